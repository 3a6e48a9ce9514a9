"""Landed HTTP responses: redelivery removal and latest-fetch selection.

Both operators are built for a hot key: one advert can be refetched so often
that it holds a large share of all rows. Selection therefore uses partial
(map-side) aggregation, never a window that would pull a whole key into one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.portals import PORTALS
from harvestry.session import materialize


# Up to this many repeated fetch_ids (16 bytes each) are sent to every executor.
BROADCAST_REPEATS = 1_000_000


def dedup_redeliveries(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id, all columns unchanged.

    Copies of a redelivered response are identical rows, so the copy kept does
    not matter; rows with different fetch_ids are all kept.

    Bodies stay where they are read: repeated fetch_ids are found on the id column
    alone, and of their copies the one at the first place in the files is kept.
    Only a list of more than BROADCAST_REPEATS repeated ids is joined by a shuffle.
    Rows that do not come from files have no place; they are few (a micro-batch)
    and are shuffled.
    """
    try:
        placed = payloads.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return payloads.dropDuplicates(["fetch_id"])
    repeated = materialize(placed.groupBy("fetch_id").agg(F.count("*").alias("_copies"), F.min("_place").alias("_first"))
                           .where("_copies > 1").select("fetch_id", "_first"))
    few = repeated.count() <= BROADCAST_REPEATS
    kept = placed.join(F.broadcast(repeated) if few else repeated, "fetch_id", "left").where(
        "_first IS NULL OR _first = _place")
    return kept.select(*payloads.columns)


def over_all_cores(df: DataFrame, read: DataFrame) -> DataFrame:
    """Deal the rows of df to all cores if the table that it reads has fewer splits than there are cores.

    Parsing is costly and a small table may be read by a single task; a large one
    has more splits than cores, and its rows stay where they are read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if read.rdd.getNumPartitions() < cores else df


def detail_payloads(payloads: DataFrame) -> DataFrame:
    """Detail responses without redelivered copies, as the parsers of both formats read them."""
    details = payloads.where(F.col("kind") == "detail")
    return over_all_cores(dedup_redeliveries(details), payloads.select("fetch_id"))


def landed(payloads: DataFrame, kind: str, website: str | None = None, as_of=None) -> DataFrame:
    """Rows of one kind (and website) fetched by as_of, redelivered copies included.

    Bodies are not shuffled to find copies; what is parsed from them is narrow and
    loses its repeats in the aggregates that follow.
    """
    cond = F.col("kind") == kind
    if website is not None:
        cond = cond & (F.col("website") == website)
    if as_of is not None:
        cond = cond & (F.col("fetched_at") <= as_of)
    return payloads.where(cond)


def latest_by(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per key, the carried columns of the row that is largest in `order`.

    A max over a struct is a partial aggregate, so a hot key is first reduced
    inside each map task.
    """
    pick = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_c_" + c) for c in carry])).alias("_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col("_pick._c_" + c).alias(c) for c in carry])


def latest_detail_payloads(payloads: DataFrame, as_of: Column) -> DataFrame:
    """Per (website, web_id): the newest successful detail fetch at or before as_of.

    Newest is the largest fetched_at, then the larger fetch_id, so a late
    arrival of an older fetch never replaces a newer one. n_fetches counts the
    distinct qualifying fetch_ids of the key.
    """
    rows = payloads.where(
        (F.col("kind") == "detail") & (F.col("status") < 400) & (F.col("fetched_at") <= as_of)
    ).select("website", "web_id", "fetch_id", "fetched_at", "landed_at")
    rows = rows.dropDuplicates(["fetch_id"])
    return rows.groupBy("website", "web_id").agg(
        F.max(F.struct("fetched_at", "fetch_id", "landed_at")).alias("_pick"),
        F.count("fetch_id").alias("n_fetches"),
    ).select(
        "website",
        "web_id",
        F.col("_pick.fetch_id").alias("fetch_id"),
        F.col("_pick.fetched_at").alias("fetched_at"),
        F.col("_pick.landed_at").alias("landed_at"),
        "n_fetches",
    )


def of_format(details: DataFrame, fmt: str) -> DataFrame:
    """Successful detail rows of the portals that use format fmt."""
    sites = [p.website for p in PORTALS.values() if p.detail_format == fmt]
    return details.where((F.col("kind") == "detail") & (F.col("status") < 400) & F.col("website").isin(sites))


# Reference SQL (DuckDB, tables as views).
PAYLOAD_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM payloads"

LATEST_DETAIL_PAYLOADS_SQL = """
SELECT website, web_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at,
       arg_max(landed_at, (fetched_at, fetch_id)) AS landed_at, count(DISTINCT fetch_id) AS n_fetches
FROM payloads
WHERE kind = 'detail' AND status < 400 AND fetched_at <= TIMESTAMP '2027-01-01 00:00:00'
GROUP BY website, web_id
"""
