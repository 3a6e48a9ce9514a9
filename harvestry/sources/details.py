"""Parsing landed detail bodies of both portal formats.

Bodies are parsed once with a declared schema; loosely typed leaves (numbers,
flags, dates) are read as text and validated later, so a bad value never fails
the job. Every function takes detail payloads without redelivered copies, as
``detail_payloads`` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.json_text import json_object
from harvestry.sources.payloads import of_format

_BASE = ["fetch_id", "website", "web_id", "fetched_at", "landed_at"]


def parse_nested(details: DataFrame) -> DataFrame:
    """Nested-format details, one row per input row.

    Columns: the payload keys, json_ok, found (the advert is stored under its
    own web id), adv (the advert struct), has_native (the key
    'nativeTranslation' is present, even if null), countries, towns.
    """
    parsed = of_format(details, "nested").select(*_BASE, json_object("body", schemas.NESTED_BODY).alias("j"))
    vac = F.col("j.pageProps.vacancy")
    found = F.coalesce(F.map_contains_key(vac, F.col("web_id")), F.lit(False))
    text = parsed.select(
        *_BASE,
        F.col("j").isNotNull().alias("json_ok"),
        found.alias("found"),
        F.when(found, F.try_element_at(vac, F.col("web_id"))).alias("adv_text"),
        F.when(found, F.col("j.pageProps.locations.countries")).alias("countries"),
        F.when(found, F.col("j.pageProps.locations.towns")).alias("towns"),
    )
    adverts = text.select("*", F.from_json("adv_text", schemas.NESTED_ADVERT).alias("adv"))
    # A translation that is null may be written so or be missing; only then are the keys read.
    named = F.when(F.col("adv.nativeTranslation").isNotNull(), True).when(
        F.col("adv_text").contains('"nativeTranslation"'),
        F.array_contains(F.json_object_keys("adv_text"), "nativeTranslation"))
    return adverts.select(
        *_BASE, "json_ok", "found", "adv", F.when(F.col("found"), F.coalesce(named, F.lit(False))).alias("has_native"),
        "countries", "towns")


def detail_scan_nested(details: DataFrame) -> DataFrame:
    """The raw advert fields the nested normaliser reads, one row per fetch_id."""
    a = F.col("adv")
    return parse_nested(details).select(
        "fetch_id",
        "web_id",
        "found",
        a["position"].alias("position"),
        a["employerName"].alias("employer_name"),
        a["settings"]["dateStart"].alias("date_start"),
        a["settings"]["dateTo"].alias("date_to"),
        a["highlights"]["salaryFrom"].alias("salary_from"),
        a["highlights"]["salaryTo"].alias("salary_to"),
        a["highlights"]["ratePer"].alias("rate_per"),
        a["highlights"]["location"]["countryId"].alias("country_id"),
        a["highlights"]["location"]["townId"].alias("town_id"),
        a["details"]["fileDetails"]["fileId"].alias("file_id"),
        "has_native",
    )


def parse_flat(details: DataFrame) -> DataFrame:
    """Flat-format details, one row per input row: payload keys, parsed, and the body struct b."""
    rows = of_format(details, "flat").select(*_BASE, json_object("body", schemas.FLAT_BODY).alias("b"))
    return rows.select(*_BASE, F.col("b").isNotNull().alias("parsed"), "b")


def _count(arr):
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def detail_scan_flat(details: DataFrame) -> DataFrame:
    """The flat fields with their Latvian names plus element counts of the three lists."""
    b = F.col("b")
    return parse_flat(details).select(
        "fetch_id",
        "web_id",
        "parsed",
        *[b[c].alias(c) for c in ("profesija", "uznemums", "papildus_prasibas", "adrese", "alga_no_lidz",
                                   "publicesanas_datums", "aktuala_lidz")],
        _count(b["datorprasmes"]).alias("n_datorprasmes"),
        _count(b["esco_prasmes"]).alias("n_esco"),
        _count(b["valodu_zinasanas"]).alias("n_valodas"),
    )
