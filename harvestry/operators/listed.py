"""What listing scans tell about adverts: which ones portals have withdrawn, and how soon new ones are fetched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.operators.catalog import lookup_side
from harvestry.portals import IT_CATEGORY, PORTALS
from harvestry.session import ts_lit
from harvestry.sources.listings import category_scans, paged_scans


def listed_adverts(payloads: DataFrame, sources: DataFrame, category: int | None = IT_CATEGORY, as_of=None) -> DataFrame:
    """Every advert of every good listing scan of a registered source.

    Returns web_source, website, scan_id, vacancy_web_id and listed_at, the time of the scan.
    category applies to portals that list several; None takes all. Listings without a scan_id are left out.
    """
    adverts = None
    for website, portal in PORTALS.items():
        found = (category_scans(payloads, portal, category, as_of) if portal.listing_format == "categorised"
                 else paged_scans(payloads, portal, as_of))
        scans = found["scans"].where("good").select("scan_id", F.col("fetched_at").alias("listed_at"))
        part = found["ids"].select("scan_id", F.col("web_id").alias("vacancy_web_id")).join(scans, "scan_id").withColumn(
            "website", F.lit(website))
        adverts = part if adverts is None else adverts.unionByName(part)
    return adverts.join(lookup_side(sources.select(F.col("id").alias("web_source"), "website")), "website")


def withdrawn_postings(vacancies: DataFrame, listed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unexpired postings that later scans of their source no longer list: id, web_source, vacancy_web_id, last_seen, n_missed.

    listed comes from listed_adverts() with all categories. A posting was last seen when it was last
    listed or fetched; n_missed is the number of scans since.
    """
    # A scan covers a whole portal, so even years of them are a few thousand times per source.
    scans = listed.groupBy("web_source", "scan_id").agg(F.min("listed_at").alias("listed_at")).groupBy("web_source").agg(
        F.collect_list("listed_at").alias("scans"))
    newest = listed.groupBy("web_source", "vacancy_web_id").agg(F.max("listed_at").alias("listed_at"))
    unexpired = vacancies.where(F.col("expires") > ts_lit(as_of)).select("id", "web_source", "vacancy_web_id", "fetched_at")
    seen = unexpired.join(newest, ["web_source", "vacancy_web_id"], "left").withColumn(
        "last_seen", F.greatest("fetched_at", "listed_at")).join(lookup_side(scans), "web_source")
    missed = F.size(F.filter("scans", lambda s: F.col("last_seen").isNull() | (s > F.col("last_seen"))))
    return seen.select("id", "web_source", "vacancy_web_id", "last_seen", missed.cast("long").alias("n_missed")).where("n_missed > 0")


def harvest_funnel(listed: DataFrame, verdicts: DataFrame, vacancies: DataFrame) -> DataFrame:
    """How many of the adverts first listed in a week were fetched, accepted and stored, and how long they waited.

    listed comes from listed_adverts(), verdicts from judge_details(). Returns web_source, week (its
    Monday), n_listed, n_fetched, n_accepted, n_stored and median_wait_hours, the time from an advert's
    first listing to its first accepted fetch.
    """
    first = listed.groupBy("web_source", "website", "vacancy_web_id").agg(F.min("listed_at").alias("listed_at"))
    fetched = verdicts.groupBy("website", F.col("web_id").alias("vacancy_web_id")).agg(
        F.min(F.when(F.col("accepted"), F.col("fetched_at"))).alias("accepted_at"), F.lit(True).alias("fetched"))
    stored = vacancies.select("web_source", "vacancy_web_id", F.lit(True).alias("stored")).distinct()
    adverts = first.join(fetched, ["website", "vacancy_web_id"], "left").join(stored, ["web_source", "vacancy_web_id"], "left")
    day = F.col("listed_at").cast("date")
    waited = F.expr("timestampdiff(MICROSECOND, listed_at, accepted_at)") / 3_600_000_000
    return adverts.groupBy("web_source", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.count("*").alias("n_listed"), F.count("fetched").alias("n_fetched"), F.count("accepted_at").alias("n_accepted"),
        F.count("stored").alias("n_stored"),
        # The median keeps a count per distinct wait, not the adverts. Those fetched before they were listed did not wait.
        F.median(F.when(F.col("accepted_at").isNotNull(), F.greatest(waited, F.lit(0.0)))).alias("median_wait_hours"))
