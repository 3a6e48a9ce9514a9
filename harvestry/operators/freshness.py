"""Freshness: which sources are due for a listing scan, which queue rows and stored
postings are due for a fetch, and the leases that claims take.

Due tests are written as ``column <= as_of - interval`` so the bare column is
compared with a constant and reaches the Parquet scan as a pushed filter.
Per-source limits use ``row_number() <= n``, which Spark turns into a
map-side group limit before the shuffle, so a source holding most rows never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harvestry.operators.catalog import TableChange
from harvestry.operators.ids import assign_ids
from harvestry.session import ts_lit

LEASE = dt.timedelta(hours=2)
REFRESH_AFTER = dt.timedelta(days=5)
EXPIRY_GRACE = dt.timedelta(hours=24)
# A refresh claim back-dates last_checked so the row is due again after LEASE.
REFRESH_LEASE_STAMP = REFRESH_AFTER - LEASE


def sources_stale(sources: DataFrame, as_of: dt.datetime) -> DataFrame:
    """id, website, stale for every source (NULLs in the deciding fields give false)."""
    now = ts_lit(as_of)
    idle_due = now >= F.col("status_updated") + F.make_dt_interval(secs=F.col("rescan_interval_s").cast("decimal(18,6)"))
    busy_due = now >= F.col("status_updated") + F.make_dt_interval(secs=F.col("scanning_time_s").cast("decimal(18,6)"))
    stale = F.when(F.col("scanning") == F.lit(False), idle_due).when(F.col("scanning") == F.lit(True), busy_due)
    return sources.select("id", "website", F.coalesce(stale, F.lit(False)).alias("stale"))


def _top_n(due: DataFrame, n: int | None) -> DataFrame:
    if n is None:
        return due
    w = Window.partitionBy("web_source").orderBy("last_checked", "id")
    return due.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def leased(table: DataFrame, claimed_ids: DataFrame, stamp: dt.datetime) -> TableChange:
    """The rows of table with the claimed ids, last checked at stamp."""
    rows = table.join(claimed_ids.select("id"), "id", "left_semi")
    return TableChange(replaced=rows.withColumn("last_checked", ts_lit(stamp)).select(*table.columns))


def queue_due(queue: DataFrame, as_of: dt.datetime) -> DataFrame:
    return queue.where(F.col("last_checked") <= ts_lit(as_of - LEASE))


def queue_claim(queue: DataFrame, as_of: dt.datetime, n: int | None = 20) -> tuple[DataFrame, DataFrame]:
    """Claim up to n due queue rows per source, oldest first; lease them until as_of + 2 h.

    Returns (claimed rows (queue_id, web_source, vacancy_web_id), new queue).
    """
    claimed = _top_n(queue_due(queue, as_of), n).select("id", "web_source", "vacancy_web_id")
    return claimed.withColumnRenamed("id", "queue_id"), leased(queue, claimed, as_of).applied_to(queue)


def refresh_due(vacancies: DataFrame, as_of: dt.datetime) -> DataFrame:
    return vacancies.where(
        (F.col("last_checked") <= ts_lit(as_of - REFRESH_AFTER))
        & (F.col("expires").isNull() | (F.col("expires") >= ts_lit(as_of - EXPIRY_GRACE)))
    )


def refresh_claim(vacancies: DataFrame, as_of: dt.datetime, n: int | None = 20) -> tuple[DataFrame, DataFrame]:
    """Claim up to n stored postings per source unchecked for 5 days and not long expired.

    Claimed rows get last_checked = as_of - 118 h, so they are due again two
    hours later. Returns (claimed rows (vacancy_id, web_source, vacancy_web_id), new vacancies).
    """
    claimed = _top_n(refresh_due(vacancies, as_of), n).select("id", "web_source", "vacancy_web_id")
    new_vacancies = leased(vacancies, claimed, as_of - REFRESH_LEASE_STAMP).applied_to(vacancies)
    return claimed.withColumnRenamed("id", "vacancy_id"), new_vacancies


def queue_drain_rounds(queue: DataFrame, as_of: dt.datetime, n: int = 20) -> DataFrame:
    """Round in which repeated claims of n rows per source at one as_of take each due row.

    Each claim leases its rows past as_of, so the k-th due row of a source (in
    (last_checked, id) order) is taken in round ceil(k / n). The rank is
    computed with a distributed global numbering, minus the number of due rows
    of earlier sources, instead of a per-source window that would put a whole
    source into one task.
    """
    due = queue_due(queue, as_of).select("id", "web_source", "vacancy_web_id", "last_checked")
    ranked = assign_ids(due, ["web_source", "last_checked", "id"], 0, id_col="_rank")
    per_source = sorted(
        (r[0], r[1]) for r in ranked.groupBy("web_source").count().collect()
    )
    offsets, running = {}, 0
    for source, count in per_source:
        offsets[source] = running
        running += count
    start = F.lit(0).cast("bigint")
    for source, off in offsets.items():
        start = F.when(F.col("web_source") == F.lit(source), F.lit(off).cast("bigint")).otherwise(start)
    k = F.col("_rank") - start
    return ranked.select(
        F.col("id").alias("queue_id"),
        "web_source",
        "vacancy_web_id",
        F.ceil(k / F.lit(n)).cast("int").alias("round"),
    )


# Reference SQL (DuckDB, tables as views) for the default parameters: as_of 2027-01-01, n = 20.
SOURCES_STALE_SQL = """
SELECT id, website,
       COALESCE(CASE WHEN scanning = false THEN TIMESTAMP '2027-01-01 00:00:00'
                          >= status_updated + to_seconds(rescan_interval_s)
                     WHEN scanning = true THEN TIMESTAMP '2027-01-01 00:00:00'
                          >= status_updated + to_seconds(scanning_time_s) END, false) AS stale
FROM sources
"""

QUEUE_CLAIM_SQL = """
SELECT id AS queue_id, web_source, vacancy_web_id FROM (
  SELECT *, row_number() OVER (PARTITION BY web_source ORDER BY last_checked, id) AS rn
  FROM unscanned_vacancies
  WHERE TIMESTAMP '2027-01-01 00:00:00' >= last_checked + INTERVAL 2 HOUR)
WHERE rn <= 20
"""

REFRESH_CLAIM_SQL = """
SELECT id AS vacancy_id, web_source, vacancy_web_id FROM (
  SELECT *, row_number() OVER (PARTITION BY web_source ORDER BY last_checked, id) AS rn
  FROM vacancies
  WHERE TIMESTAMP '2027-01-01 00:00:00' >= last_checked + INTERVAL 5 DAY
    AND (expires IS NULL OR TIMESTAMP '2027-01-01 00:00:00' <= expires + INTERVAL 24 HOUR))
WHERE rn <= 20
"""

QUEUE_DRAIN_ROUNDS_SQL = """
SELECT id AS queue_id, web_source, vacancy_web_id,
       CAST(ceil(row_number() OVER (PARTITION BY web_source ORDER BY last_checked, id) / 20.0) AS INTEGER) AS round
FROM unscanned_vacancies
WHERE TIMESTAMP '2027-01-01 00:00:00' >= last_checked + INTERVAL 2 HOUR
"""
