"""Names and titles that are only spelled differently: merging them in the catalog, and finding repeated postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import name_key
from harvestry.operators.catalog import DIMENSIONS, Catalog, TableChange
from harvestry.session import materialize

MERGED = ("employer", "city")


def other_spellings(catalog: Catalog) -> DataFrame:
    """Employer and city names to merge: dimension, id, name, and the kept_id and kept_name that stay.

    Names are the same if they differ only in case, Unicode form or the amount of white
    space; the one with the smallest id stays.
    """
    names = None
    for dimension in MERGED:
        table, name, _ = DIMENSIONS[dimension]
        part = getattr(catalog, table).select(F.lit(dimension).alias("dimension"), "id", F.col(name).alias("name"))
        names = part if names is None else names.unionByName(part)
    keyed = names.withColumn("key", name_key("name"))
    kept = keyed.groupBy("dimension", "key").agg(F.min(F.struct("id", "name")).alias("kept"), F.count("*").alias("spellings"))
    return keyed.join(kept.where("spellings > 1"), ["dimension", "key"]).where("id <> kept.id").select(
        "dimension", "id", "name", F.col("kept.id").alias("kept_id"), F.col("kept.name").alias("kept_name"))


def merge_changes(vacancies: DataFrame, new_names: dict[str, TableChange], merged: DataFrame) -> dict[str, TableChange]:
    """What merging the names that other_spellings() gave does to the dimension tables and to postings.

    new_names are names not stored yet; those that are merged are not stored at all.
    """
    changes, rows = dict(new_names), vacancies
    for dimension in MERGED:
        part, table = merged.where(F.col("dimension") == dimension), DIMENSIONS[dimension][0]
        changes[table] = TableChange(added=new_names[table].added.join(part.select("id"), "id", "left_anti"), removed=part)
        rows = rows.join(part.select(F.col("id").alias(dimension), F.col("kept_id").alias(f"_{dimension}")), dimension, "left")
    rows = rows.where(" OR ".join(f"_{d} IS NOT NULL" for d in MERGED))
    rows = rows.withColumns({d: F.coalesce(f"_{d}", d) for d in MERGED}).select(*vacancies.columns)
    return {**changes, "vacancies": TableChange(replaced=materialize(rows))}


def repeated_postings(vacancies: DataFrame) -> DataFrame:
    """Groups of stored postings with one employer, city and title, however the title is spelled.

    Returns group_id (the smallest vacancy id), employer, city, vacancy_ids, n_sources and
    first_published. Postings without employer, city or title belong to no group.
    """
    titled = vacancies.where("employer IS NOT NULL AND city IS NOT NULL").select(
        "id", "employer", "city", "web_source", "published", name_key("title").alias("key"))
    groups = titled.where("key <> ''").groupBy("employer", "city", "key").agg(
        F.min("id").alias("group_id"), F.array_sort(F.collect_list("id")).alias("vacancy_ids"),
        F.size(F.collect_set("web_source")).cast("long").alias("n_sources"), F.min("published").alias("first_published"))
    return groups.where(F.size("vacancy_ids") > 1).select(
        "group_id", "employer", "city", "vacancy_ids", "n_sources", "first_published")
