"""Fixity audit of WARC archives kept in several places, with Merkle trees.

The digests of an archive's records are joined in order over ranges of offsets,
and these ranges' digests again, up to one digest for the archive. Two replicas with
equal roots are equal; otherwise only branches that differ are followed down to the
damaged records, so that replicas exchange few digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.storage import stored

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 1 << 16
FAN_OUT = 16
LEVELS = 5


def warc_records(pages: DataFrame, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Lay pages (page_id, url, html) out as WARC resource records in archives of about archive_bytes.

    Returns archive, offset, length, page_id, digest and record (the bytes). Other columns
    are ignored; a null url or page is written as empty. Every row gives a record,
    repeated rows too. Records lie in the order of page_id, nulls first. Where only
    the digests are used, records are not moved to lay them out.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit(f"\r\nWARC-Date: {date}\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n")).cast("binary")
    records = pages.select("page_id", F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    records = records.withColumn("digest", F.sha2("record", 256))
    total = records.agg(F.sum(F.octet_length("record").cast("long"))).first()[0] or 0
    sized = records.withColumn("length", F.octet_length("record").cast("long")).withColumn(
        "archive", F.pmod(F.xxhash64("page_id"), F.lit(-(-total // archive_bytes) or 1)))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    places = sized.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return places.select("archive", "offset", "length", "page_id", "digest", "record")


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves of the trees: archive, offset and digest of every record; all that an audit needs of a replica."""
    return stored(records.select("archive", "offset", "digest"), "record-digests")


def _joined(children: DataFrame, width: int) -> DataFrame:
    """Digests of ranges `width` positions wide, each over its children in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    text = F.array_join(F.transform(parts, lambda c: F.concat_ws(":", c["offset"].cast("string"), c["digest"])), "\n")
    return children.groupBy("archive", F.floor(F.col("offset") / width).alias("offset")).agg(F.sha2(text, 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose digests differ, or that only one side has."""
    both = left.withColumnRenamed("digest", "left").join(right.withColumnRenamed("digest", "right"), ["archive", "offset"], "full")
    return both.where(~F.col("left").eqNullSafe(F.col("right")))


def damaged_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find the records in which two replicas differ, given their record_digests().

    Returns archive, offset, left and right: the digests, null where a replica
    lacks the record. Equal replicas, and two empty ones, give no rows.
    """
    trees = []
    for leaves in (left, right):
        levels = [leaves, stored(_joined(leaves, RANGE_BYTES), "range-digests")]
        for _ in range(LEVELS - 1):
            levels.append(_joined(levels[-1], FAN_OUT))
        trees.append(levels)
    found = stored(_differing(trees[0][-1], trees[1][-1]), "differing-roots")
    for level in range(LEVELS - 1, -1, -1):
        width = FAN_OUT if level else RANGE_BYTES
        above = found.select("archive", F.col("offset").alias("above"))
        below = [t[level].withColumn("above", F.floor(F.col("offset") / width)).join(above, ["archive", "above"], "left_semi")
                 .drop("above") for t in trees]
        found = stored(_differing(*below), "differing-branches")
    return found.select("archive", "offset", "left", "right")
