"""Fetch manifests: the URLs an outside fetcher should land next.

The engine never calls the portals itself. It turns claims and missing image
files into tables of URLs; the fetched responses come back as payload rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.rows import keep_where
from harvestry.operators.catalog import Catalog, lookup_side
from harvestry.operators.freshness import queue_claim, refresh_claim
from harvestry.portals import PORTAL_A, PORTALS, Portal
from harvestry.sources.details import parse_nested
from harvestry.sources.listings import page_build_id


def url_from_template(template: str, values: dict[str, Column]) -> Column:
    """concat() of a '{name}' format string, with each placeholder replaced by a column."""
    parts = []
    for piece in re.split(r"(\{[a-z_]+\})", template):
        if not piece:
            continue
        if piece.startswith("{") and piece.endswith("}"):
            parts.append(values[piece[1:-1]])
        else:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def latest_build_token(payloads: DataFrame, as_of, portal: Portal = PORTAL_A) -> str | None:
    """Build token of the portal's latest page (by fetched_at, then fetch_id) at or before as_of.

    One value comes back to the driver.
    """
    pages = page_build_id(payloads).where((F.col("website") == portal.website) & (F.col("fetched_at") <= as_of))
    row = pages.agg(F.max(F.struct("fetched_at", "fetch_id", "build_token")).alias("l")).collect()[0]["l"]
    return None if row is None else row["build_token"]


def fetch_manifest(catalog: Catalog, payloads: DataFrame, as_of, n: int | None = None) -> DataFrame:
    """(web_source, vacancy_web_id, claim, url) for the queue and refresh claims due at as_of."""
    q, _ = queue_claim(catalog.unscanned_vacancies, as_of, n)
    r, _ = refresh_claim(catalog.vacancies, as_of, n)
    claims = q.select("web_source", "vacancy_web_id", F.lit("queue").alias("claim")).unionByName(
        r.select("web_source", "vacancy_web_id", F.lit("refresh").alias("claim"))
    )
    src = lookup_side(catalog.sources.select(F.col("id").alias("web_source"), "website"))
    named = claims.join(src, "web_source")
    url = F.lit(None).cast("string")
    for website, portal in PORTALS.items():
        values = {"web_id": F.col("vacancy_web_id")}
        if "{token}" in portal.detail_url:
            token = latest_build_token(payloads, as_of, portal)
            if token is None:
                continue
            values["token"] = F.lit(token)
        url = F.when(F.col("website") == website, url_from_template(portal.detail_url, values)).otherwise(url)
    return named.select("web_source", "vacancy_web_id", "claim", url.alias("url")).where(F.col("url").isNotNull())


def attachment_manifest(payloads: DataFrame, attachments: DataFrame, portal: Portal = PORTAL_A) -> DataFrame:
    """(file_id, web_id, url) for image files named by landed adverts with no successful fetch yet."""
    fid = F.col("adv.details.fileDetails.fileId")
    parsed = parse_nested(payloads).select("found", "website", fid.alias("file_id"), "web_id")
    named = keep_where(parsed, F.col("found") & (F.col("website") == portal.website) & F.col("file_id").isNotNull()
                       & (F.col("file_id") != "")).select("file_id", "web_id")
    per_file = named.groupBy("file_id").agg(F.min("web_id").alias("web_id"))
    fetched = attachments.where(F.col("status") == 200).select("file_id").distinct()
    missing = per_file.join(fetched, "file_id", "left_anti")
    return missing.select("file_id", "web_id", url_from_template(portal.file_url, {"file_id": F.col("file_id")}).alias("url"))
