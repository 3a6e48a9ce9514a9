"""Alerts for saved searches: which postings a search finds now but did not find in an earlier version of the catalog.

All searches are answered by one join. A search's arguments mean what they mean in
``operators.search``: one that is left out adds no filter, an explicit null finds only NULL.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.session import EPOCH, ts_lit

SAVED_SEARCH = ("search_id string, source string, include_expired boolean, employers array<bigint>, countries array<bigint>, "
                "cities array<bigint>, min_salary double, max_salary double, salary_hourly boolean, remote_job boolean, max_age int")
ADVERT = ["web_source", "vacancy_web_id"]
SEARCHED = ["employer", "country", "city", "salary_min", "salary_max", "is_hourly_rate", "remote", "published", "expires"]


def read_searches(spark: SparkSession, path: str) -> DataFrame:
    """Saved searches from a file with one JSON object a line: search_id and the arguments of a search.

    The column given lists the arguments that are there, since a missing one differs from a null.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.from_json("value", SAVED_SEARCH).alias("search"), F.json_object_keys("value").alias("given")).select(
        "search.*", "given")


def _left_out(argument: str) -> Column:
    return ~F.array_contains("given", argument)


def _one_of(column: str, argument: str) -> Column:
    return _left_out(argument) | (F.size(argument) == 0) | F.col(column).isNull() | F.array_contains(argument, F.col(column))


def _equals(column: str, argument: str) -> Column:
    return _left_out(argument) | F.col(column).isNull() | (F.col(column) == F.col(argument))


def matches(vacancies: DataFrame, searches: DataFrame, sources: DataFrame, as_of: dt.datetime) -> DataFrame:
    """search_id, web_source, vacancy_web_id and id of every posting that a search finds.

    Searches and postings meet on source and city, the finest keys that searches name. A posting
    has its city and 'any' as keys, a search either 'any' or its cities and 'none', so a pair meets once.
    """
    ids = searches.select("source").distinct().join(sources, F.col("source") == F.col("website")).groupBy("source").agg(
        F.min("id").alias("web_source"))
    listed = F.transform(F.array_compact("cities"), lambda c: c.cast("string"))
    any_city = _left_out("cities") | F.coalesce(F.size("cities") == 0, F.lit(False))
    places = F.when(any_city, F.array(F.lit("any"))).otherwise(
        F.array_distinct(F.concat(F.coalesce(listed, F.array().cast("array<string>")), F.array(F.lit("none")))))
    keyed = searches.join(ids, "source").withColumn("place", F.explode(places))
    rows = vacancies.select("id", *ADVERT, *SEARCHED, F.explode(
        F.array(F.coalesce(F.col("city").cast("string"), F.lit("none")), F.lit("any"))).alias("place"))
    earliest = F.when(F.col("include_expired"), ts_lit(EPOCH)).otherwise(ts_lit(as_of))
    band = (_left_out("min_salary") | (F.col("min_salary") <= F.col("salary_max"))) & (
        _left_out("max_salary") | (F.col("salary_max") <= F.col("max_salary")))
    found = [
        F.col("expires") > earliest,
        _left_out("max_age") | (F.col("published") >= ts_lit(as_of) - F.make_dt_interval("max_age")),
        _one_of("employer", "employers"), _one_of("country", "countries"),
        _equals("is_hourly_rate", "salary_hourly"), _equals("remote", "remote_job"),
        F.col("salary_min").isNull() | F.col("salary_max").isNull() | band,
    ]
    return rows.join(keyed, ["web_source", "place"]).where(reduce(Column.__and__, found)).select("search_id", *ADVERT, "id")


def search_alerts(before: DataFrame, now: DataFrame, searches: DataFrame, sources: DataFrame,
                  as_of_before: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Adverts that a search finds in now but not in before: search_id, web_source, vacancy_web_id, vacancy_id, reason.

    reason is 'new' for adverts that before lacks, else 'changed'. Time alone only takes postings out of
    a search, so as_of must not be earlier than as_of_before, and only adverts with changed values are searched.
    """
    if as_of < as_of_before:
        raise ValueError("as_of is earlier than as_of_before")
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in [*ADVERT, *SEARCHED]])
    same = reduce(Column.__and__, [F.col(c) == F.col(f"old_{c}") for c in ADVERT]
                  + [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in SEARCHED])
    changed = now.join(old, same, "left_anti")
    earlier = before.join(changed.select(*ADVERT).distinct(), ADVERT, "left_semi")
    found = matches(changed, searches, sources, as_of).groupBy("search_id", *ADVERT).agg(F.min("id").alias("vacancy_id"))
    known = earlier.select(*ADVERT).distinct().withColumn("reason", F.lit("changed"))
    return found.join(matches(earlier, searches, sources, as_of_before), ["search_id", *ADVERT], "left_anti").join(
        known, ADVERT, "left").select("search_id", *ADVERT, "vacancy_id", F.coalesce("reason", F.lit("new")).alias("reason"))
