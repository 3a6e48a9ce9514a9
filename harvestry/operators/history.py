"""What changed: between two versions of the catalog, and in adverts from fetch to fetch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.operators.catalog import Catalog
from harvestry.operators.ids import assign_ids
from harvestry.session import materialize

TRACKED = ["title", "employer", "salary_min", "salary_max", "hourly_rate", "remote", "published", "expires",
           "country_code", "city_name", "description"]


def _table_diff(name: str, older: DataFrame, newer: DataFrame) -> DataFrame:
    columns = [c for c in newer.columns if c != "id"]
    old = older.select(F.col("id").alias("old_id"), F.struct(*columns).alias("old"))
    both = newer.select(F.col("id").alias("new_id"), F.struct(*columns).alias("new")).join(
        old, F.col("new_id") == F.col("old_id"), "full")
    change = (F.when(F.col("old_id").isNull(), "inserted").when(F.col("new_id").isNull(), "removed")
              .when(F.size(_differing(columns)) > 0, "updated"))
    return both.select(
        F.lit(name).alias("table_name"), F.coalesce("new_id", "old_id").alias("row_id"), change.alias("change"),
        F.when(change == "updated", _differing(columns)).alias("changed_columns")).where(F.col("change").isNotNull())


def _differing(columns: list[str]):
    """The names of the columns that differ between the structs old and new; NULL equals NULL."""
    return F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))


def snapshot_diff(older: Catalog, newer: Catalog) -> DataFrame:
    """Rows inserted, updated and removed since the older version: table_name, row_id, change, changed_columns.

    Rows match by id. Values compare exactly, NULL equals only NULL, and a summary counts as one column.
    """
    before = older.as_dict()
    return reduce(DataFrame.unionByName, [_table_diff(n, before[n], df) for n, df in newer.as_dict().items()])


def posting_versions(postings: DataFrame) -> DataFrame:
    """The versions of every advert, told by comparing each of its details with the one fetched just before.

    postings are canonical postings, one per fetch_id; those without a web_id are left out.
    A version begins at an advert's first detail and wherever a tracked value differs.
    Returns website, web_id, version, valid_from, valid_to, n_fetches, changed and the
    tracked values.

    One advert may hold a third of all details, so none is gathered in one task: all
    details get their place in one order of adverts and times, and neighbours meet by a
    join on that place. The number of details between two beginnings is the difference
    of their places.
    """
    advert = ["website", "web_id"]
    postings = materialize(postings.where(F.col("web_id").isNotNull()).select(*advert, "fetched_at", "fetch_id", *TRACKED))
    # Descriptions are long; only their digests are put in order.
    rows = postings.withColumn("description", F.sha2("description", 256))
    placed = assign_ids(rows, [*advert, "fetched_at", "fetch_id"], 0, id_col="place")
    current = placed.select("place", *advert, "fetched_at", "fetch_id", F.struct(*TRACKED).alias("new"))
    before = placed.select((F.col("place") + 1).alias("place"), F.struct(*advert).alias("neighbour"), F.struct(*TRACKED).alias("old"))
    same = F.coalesce(F.col("neighbour") == F.struct(*advert), F.lit(False))
    compared = current.join(before, "place", "left").select(
        "place", *advert, "fetched_at", "fetch_id", same.alias("later"),
        F.when(same, _differing(TRACKED)).otherwise(F.array().cast("array<string>")).alias("changed"))
    begins = assign_ids(compared.where(~F.col("later") | (F.size("changed") > 0)), ["place"], 0, id_col="number")

    first = begins.where(~F.col("later")).select(*advert, F.col("number").alias("first"))
    following = begins.select((F.col("number") - 1).alias("number"), F.col("place").alias("next_place"),
                              F.when(F.col("later"), F.col("fetched_at")).alias("valid_to"))
    end = F.lit(postings.count() + 1)
    versions = begins.join(first, advert).join(following, "number", "left").select(
        "fetch_id", *advert, (F.col("number") - F.col("first") + 1).alias("version"), F.col("fetched_at").alias("valid_from"),
        "valid_to", (F.coalesce("next_place", end) - F.col("place")).alias("n_fetches"), "changed")
    return versions.join(postings.select("fetch_id", *TRACKED), "fetch_id").drop("fetch_id")
