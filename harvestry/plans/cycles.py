"""The three maintenance cycles, each one plan over all sources at once.

discovery: stale sources -> good listing scans -> enqueue unseen ids -> mark sources scanned
ingest:    claim queue rows -> latest landed detail -> judge + normalise -> insert -> acknowledge
refresh:   claim stale postings -> newer landed detail -> judge + normalise -> overwrite

Only the claimed keys reach the parsers: payloads are semi-joined to the
claims before any JSON is read, so a cycle's parsing work follows the claim
size, not the payload table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.tagging import Taxonomy
from harvestry.operators import catalog as cat
from harvestry.operators.catalog import Catalog, TableChange, lookup_side
from harvestry.operators.freshness import REFRESH_LEASE_STAMP, leased, queue_claim, refresh_claim, sources_stale
from harvestry.operators.normalize import judge_and_normalize
from harvestry.portals import PORTALS
from harvestry.session import materialize, ts_lit
from harvestry.sources.listings import category_scans, paged_scans


@dataclass(frozen=True)
class CycleResult:
    rows: DataFrame  # the per-key outcome table of the cycle
    changes: dict[str, TableChange]  # rows that the cycle changes, adds to the quarantine or removes, by table
    tables: dict[str, DataFrame] = field(default_factory=dict)  # tables that it replaces as a whole
    before: Catalog | None = None  # the catalog that the cycle started from

    @property
    def catalog(self) -> Catalog:
        """The catalog after the cycle."""
        changed = {n: c.applied_to(getattr(self.before, n)) for n, c in self.changes.items() if n in self.before.as_dict()}
        return self.before.with_(**self.tables, **changed)


def _websites(sources: DataFrame) -> DataFrame:
    return lookup_side(sources.select(F.col("id").alias("web_source"), "website"))


def listed_ids(payloads: DataFrame, sources: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Ids of good listing scans at or before as_of for every known portal.

    Returns (ids as (web_source, vacancy_web_id), scans as (website, scan_id, good, complete)).
    """
    ids, scans = [], []
    for website, portal in PORTALS.items():
        s = category_scans(payloads, portal, as_of=as_of) if portal.listing_format == "categorised" else paged_scans(
            payloads, portal, as_of=as_of)
        good = s["scans"].where("good").select("scan_id")
        ids.append(s["ids"].join(good, "scan_id", "left_semi").select(F.lit(website).alias("website"), "web_id"))
        scans.append(s["scans"].select(F.lit(website).alias("website"), "scan_id", "good", "complete"))
    all_ids = ids[0]
    for d in ids[1:]:
        all_ids = all_ids.unionByName(d)
    all_scans = scans[0]
    for d in scans[1:]:
        all_scans = all_scans.unionByName(d)
    keyed = all_ids.join(_websites(sources), "website").select("web_source", F.col("web_id").alias("vacancy_web_id"))
    return keyed, all_scans


def discovery_cycle(catalog: Catalog, payloads: DataFrame, as_of: dt.datetime) -> CycleResult:
    """Queue unseen ids of good scans for stale sources and mark those sources scanned."""
    before = catalog
    due = sources_stale(catalog.sources, as_of).where("stale").select(F.col("id").alias("web_source"), "website")
    ids, scans = listed_ids(payloads, catalog.sources, as_of)
    ids = ids.join(F.broadcast(due.select("web_source")), "web_source", "left_semi")
    new_rows = cat.queue_enqueue(ids, catalog.vacancies, catalog.unscanned_vacancies)
    scanned = due.join(scans.where("good").select("website").distinct(), "website", "left_semi")
    changes = scanned.select("website", F.lit(False).alias("_new"))
    sources = cat.mark_sources(catalog.sources, changes, as_of)
    out = new_rows.select("web_source", "vacancy_web_id", "last_checked")
    return CycleResult(out, {"unscanned_vacancies": TableChange(added=new_rows)}, {"sources": sources}, before=before)


def _claimed_payloads(payloads: DataFrame, claims: DataFrame, as_of, newer_than: str | None = None) -> DataFrame:
    """Latest detail row (any status) per claimed (website, web_id) at or before as_of.

    claims has website, web_id and optionally the column newer_than: only
    payloads fetched after it (NULL is older than any) qualify.
    """
    keys = claims.select("website", "web_id", *([newer_than] if newer_than else []))
    rows = payloads.where((F.col("kind") == "detail") & (F.col("fetched_at") <= ts_lit(as_of)))
    rows = rows.join(keys, ["website", "web_id"], "inner")
    if newer_than:
        rows = rows.where(F.col(newer_than).isNull() | (F.col("fetched_at") > F.col(newer_than))).drop(newer_than)
    latest = rows.groupBy("website", "web_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_l")).select(
        F.col("_l.fetch_id").alias("fetch_id")
    )
    # The claimed rows feed the verdicts, the normaliser and the outcome table;
    # they are bounded by the claim size and checkpointed once. They are few
    # bytes but costly to parse, so they are spread over every core first
    # rather than left in the one or two partitions AQE would coalesce them to.
    picked = rows.join(latest, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return materialize(picked.repartition(rows.sparkSession.sparkContext.defaultParallelism, "fetch_id"))


def _rejected(verdicts: DataFrame, as_of: dt.datetime) -> TableChange:
    """Rejected payloads with their reason, to be added to the quarantine."""
    return TableChange(added=verdicts.where(~F.col("accepted")).withColumn("judged_at", ts_lit(as_of)))


def _judged(catalog: Catalog, subset: DataFrame, attachments: DataFrame, ocr_text: DataFrame,
            taxonomy: Taxonomy) -> tuple[DataFrame, DataFrame, DataFrame, Catalog]:
    """Verdicts and accepted postings of claimed payloads, new dimension names, and the catalog that has them."""
    verdicts, accepted = judge_and_normalize(subset, attachments, ocr_text, taxonomy)
    batch = accepted.join(_websites(catalog.sources), "website")
    names, catalog = cat.dimension_upsert(catalog, batch)
    return verdicts, batch, names, catalog


def ingest_cycle(catalog: Catalog, payloads: DataFrame, attachments: DataFrame, ocr_text: DataFrame,
                 taxonomy: Taxonomy, as_of: dt.datetime, n: int | None = None) -> CycleResult:
    """Claim due queue rows, insert their accepted latest details, acknowledge processed rows.

    Claimed rows without a payload stay in the queue, leased.
    """
    before = catalog
    claimed, _ = queue_claim(catalog.unscanned_vacancies, as_of, n)
    claims = materialize(claimed.join(_websites(catalog.sources), "web_source", "left")
                         .withColumnRenamed("vacancy_web_id", "web_id"))
    subset = _claimed_payloads(payloads, claims, as_of)
    verdicts, batch, names, with_names = _judged(catalog, subset, attachments, ocr_text, taxonomy)
    inserted, _ = cat.vacancy_insert(with_names, batch, as_of, upsert_dimensions=False)
    stored_before = catalog.vacancies.select(
        "web_source", F.col("vacancy_web_id").alias("web_id"), F.col("id").alias("_stored_id"))
    ins = inserted.select("web_source", F.col("vacancy_web_id").alias("web_id"), F.col("id").alias("_new_id"))
    v = verdicts.select("website", "web_id", "accepted", "reject_reason")
    rows = (
        claims.join(v, ["website", "web_id"], "left")
        .join(stored_before, ["web_source", "web_id"], "left")
        .join(ins, ["web_source", "web_id"], "left")
    )
    outcome = (
        F.when(F.col("accepted").isNull(), F.lit("no_payload"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("_stored_id").isNotNull(), F.lit("already_stored"))
        .otherwise(F.lit("inserted"))
    )
    out = materialize(rows.select(
        "queue_id",
        "web_source",
        F.col("web_id").alias("vacancy_web_id"),
        outcome.alias("outcome"),
        F.when(F.col("accepted") == F.lit(False), F.col("reject_reason")).alias("reject_reason"),
        F.when(outcome.isin("inserted", "already_stored"), F.coalesce("_new_id", "_stored_id")).alias("vacancy_id"),
    ))
    done = F.col("outcome") != "no_payload"
    waiting = leased(catalog.unscanned_vacancies, out.where(~done).select(F.col("queue_id").alias("id")), as_of)
    queue = TableChange(replaced=waiting.replaced, removed=out.where(done).select(F.col("queue_id").alias("id")))
    return CycleResult(out, {"vacancies": TableChange(added=inserted), "unscanned_vacancies": queue,
                             "quarantine": _rejected(verdicts, as_of), **cat.added_names(names)}, before=before)


def refresh_cycle(catalog: Catalog, payloads: DataFrame, attachments: DataFrame, ocr_text: DataFrame,
                  taxonomy: Taxonomy, as_of: dt.datetime, n: int | None = None) -> CycleResult:
    """Claim postings due for a refresh and overwrite them from newer accepted details.

    Failed or missing refreshes keep their old values and their lease.
    """
    before = catalog
    claimed, _ = refresh_claim(catalog.vacancies, as_of, n)
    stored_fetch = catalog.vacancies.select(F.col("id").alias("vacancy_id"), F.col("fetched_at").alias("_stored_fetch"))
    claims = materialize(
        claimed.join(_websites(catalog.sources), "web_source", "left")
        .join(stored_fetch, "vacancy_id")
        .withColumnRenamed("vacancy_web_id", "web_id")
    )
    subset = _claimed_payloads(payloads, claims, as_of, newer_than="_stored_fetch")
    verdicts, batch, names, with_names = _judged(catalog, subset, attachments, ocr_text, taxonomy)
    updates, _ = cat.vacancy_update(with_names, batch, as_of, upsert_dimensions=False)
    updates = materialize(updates)
    v = verdicts.select("website", "web_id", "accepted", "reject_reason")
    rows = claims.join(v, ["website", "web_id"], "left")
    outcome = (
        F.when(F.col("accepted").isNull(), F.lit("no_payload"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .otherwise(F.lit("updated"))
    )
    out = materialize(rows.select(
        "vacancy_id",
        "web_source",
        F.col("web_id").alias("vacancy_web_id"),
        outcome.alias("outcome"),
        F.when(F.col("accepted") == F.lit(False), F.col("reject_reason")).alias("reject_reason"),
    ))
    failed = claims.select(F.col("vacancy_id").alias("id")).join(updates.select("id"), "id", "left_anti")
    waiting = leased(catalog.vacancies, failed, as_of - REFRESH_LEASE_STAMP)
    vacancies = TableChange(replaced=updates.select(*catalog.vacancies.columns).unionByName(waiting.replaced))
    return CycleResult(out, {"vacancies": vacancies, "quarantine": _rejected(verdicts, as_of), **cat.added_names(names)}, before=before)
