"""Listing payloads: which advert ids a listing scan names, and whether the scan is good.

A categorised portal lands one body per scan; a paged portal lands pages of a
fixed size at offsets 0, page, 2*page, ... and a scan ends at its first short
page. Completeness is decided per scan with an aggregate over its page rows
(a scan has tens of pages, so no group is large), then ids are read only from
the pages the scan uses. Both read the parsed rows, which are stored once,
since a body costs far more to parse than its ids take to store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.json_text import is_json
from harvestry.portals import IT_CATEGORY, PORTAL_A, PORTAL_B, Portal
from harvestry.session import materialize
from harvestry.sources.payloads import landed


def integer_text(c: Column) -> Column:
    """A JSON id (number or text) as a decimal integer string: no sign for positives, no zeros in front, no fraction.

    Values that are not whole numbers give NULL. The digits are kept as text, however many there are.
    """
    whole = r"^\s*(?:\+|(-))?0*([0-9]+?)(?:\.0*)?\s*\z"
    digits = F.regexp_extract(c, whole, 2)
    sign = F.when(digits != "0", F.regexp_extract(c, whole, 1)).otherwise(F.lit(""))
    return F.when(c.rlike(whole), F.concat(sign, digits))


def listing_category_scan(payloads: DataFrame, portal: Portal = PORTAL_A, category: int = IT_CATEGORY,
                          as_of=None) -> DataFrame:
    """(scan_id, web_id, fetched_at) for every listed advert whose categories contain category."""
    return _category_scan(payloads, portal, category, as_of)["ids"]


def category_scans(payloads: DataFrame, portal: Portal = PORTAL_A, category: int | None = IT_CATEGORY, as_of=None) -> dict:
    """Scans of a categorised portal and the ids that they list under category, or under any if it is None."""
    return _category_scan(payloads, portal, category, as_of)


def _category_scan(payloads: DataFrame, portal: Portal, category: int | None, as_of) -> dict:
    rows = landed(payloads, "listing", portal.website, as_of)
    parsed = rows.select(
        "scan_id",
        "fetched_at",
        "status",
        "body",
        F.from_json("body", schemas.LISTING_NESTED)["vacancies"].alias("items"),
    ).withColumn("ok", (F.col("status") < 400) & is_json("body", "{") & F.col("items").isNotNull())
    parsed = materialize(parsed.select("scan_id", "fetched_at", "ok", "items"))
    # One body holds the whole scan, so a scan is good and complete once one has landed
    # well; failed responses beside it, before or after, change nothing.
    scans = parsed.groupBy("scan_id").agg(
        F.bool_or("ok").alias("good"), F.min(F.when(F.col("ok"), F.col("fetched_at"))).alias("fetched_at")
    ).withColumn("complete", F.col("good"))
    items = parsed.where("ok").select("scan_id", "fetched_at", F.explode("items").alias("it"))
    wanted = F.lit(True) if category is None else F.exists(
        F.col("it.categories"), lambda c: c.try_cast("double") == F.lit(float(category)))
    ids = items.where(F.coalesce(wanted, F.lit(False))).select(
        "scan_id", integer_text(F.col("it.id")).alias("web_id"), "fetched_at"
    ).where(F.col("web_id").isNotNull())
    ids = ids.groupBy("scan_id", "web_id").agg(F.min("fetched_at").alias("fetched_at"))
    return {"ids": ids, "scans": scans}


def paged_scans(payloads: DataFrame, portal: Portal = PORTAL_B, as_of=None) -> dict:
    """Per scan: the pages it uses and whether it is good; and the ids of good scans.

    Pages are used in offset order up to and including the first page with
    fewer than page_size rows. A scan is good when that page exists and every
    page up to it has a response that succeeded and parsed as a JSON array. Failed
    responses to the same page do not matter, whether they landed before or after.
    """
    size = portal.page_size
    rows = landed(payloads, "listing", portal.website, as_of)
    pages = rows.select(
        "scan_id",
        "page_offset",
        "fetched_at",
        F.when((F.col("status") < 400) & is_json("body", "["), F.from_json("body", schemas.LISTING_FLAT)).alias("items"),
        F.when(F.col("status") < 400, F.json_array_length("body")).alias("n"),
    ).withColumn("ok", F.col("items").isNotNull() & F.col("n").isNotNull())
    pages = materialize(pages)
    short = F.col("ok") & (F.col("n") < size)
    stats = pages.groupBy("scan_id").agg(
        F.min(F.when(short, F.col("page_offset"))).alias("end_offset"),
        F.collect_set(F.when(F.col("ok"), F.col("page_offset"))).alias("ok_offsets"),
    )
    expected = F.sequence(F.lit(0), F.col("end_offset"), F.lit(size))
    good = (
        F.col("end_offset").isNotNull()
        & (F.col("end_offset") % size == 0)
        & F.forall(expected, lambda o: F.array_contains(F.col("ok_offsets"), o))
    )
    # A scan that is not good stays open: a failed page may still be fetched again.
    scans = stats.select("scan_id", "end_offset", F.coalesce(good, F.lit(False)).alias("good")).withColumn(
        "complete", F.col("good"))
    used = pages.where("ok").join(scans.where("good"), "scan_id").where(F.col("page_offset") <= F.col("end_offset"))
    first_fetch = used.groupBy("scan_id").agg(F.min("fetched_at").alias("scan_fetched_at"))
    ids = used.select("scan_id", F.explode("items").alias("it")).select(
        "scan_id", integer_text(F.col("it.id")).alias("web_id")
    ).where(F.col("web_id").isNotNull()).distinct()
    ids = ids.join(first_fetch, "scan_id").withColumnRenamed("scan_fetched_at", "fetched_at")
    return {"ids": ids, "scans": scans.join(first_fetch, "scan_id", "left").withColumnRenamed("scan_fetched_at", "fetched_at")}


def listing_paged_scan(payloads: DataFrame, portal: Portal = PORTAL_B, as_of=None) -> DataFrame:
    """(scan_id, web_id, fetched_at) for every id on a used page of a good scan."""
    return paged_scans(payloads, portal, as_of)["ids"]


def page_build_id(payloads: DataFrame) -> DataFrame:
    """The site build token of every landed search page, NULL when failed or missing.

    '/_next/static/chunks/' is deleted first; the token runs from after the
    first '<script src="/_next/static/' to the next '/_'.
    """
    marker = '<script src="/_next/static/'
    rows = landed(payloads, "page")
    s = F.replace(F.col("body"), F.lit("/_next/static/chunks/"), F.lit(""))
    start = F.instr(s, marker)
    rest = F.substr(s, start + F.lit(len(marker)))
    end = F.instr(rest, "/_")
    token = F.when((F.col("status") < 400) & (start > 0) & (end > 0), F.substr(rest, F.lit(1), end - 1))
    return rows.select("fetch_id", "website", "fetched_at", token.alias("build_token")).dropDuplicates(["fetch_id"])


# Reference SQL (DuckDB, tables as views).
PAGE_BUILD_ID_SQL = """
SELECT fetch_id, website, fetched_at,
       CASE WHEN status < 400 AND strpos(s, '<script src="/_next/static/') > 0
                 AND strpos(substr(s, strpos(s, '<script src="/_next/static/') + 27), '/_') > 0
            THEN substr(substr(s, strpos(s, '<script src="/_next/static/') + 27), 1,
                        strpos(substr(s, strpos(s, '<script src="/_next/static/') + 27), '/_') - 1) END AS build_token
FROM (SELECT DISTINCT fetch_id, website, fetched_at, status, replace(body, '/_next/static/chunks/', '') AS s
      FROM payloads WHERE kind = 'page')
"""
