"""Named jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one Parquet table per name (payloads, attachments, ocr_text,
keyword_dicts and the six catalog tables). Parameters take the defaults a
scheduled run uses: the reference time ``as_of`` of the data, dictionary 1,
claims of 20 rows per source.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.rows import keep_where
from harvestry.functions.tagging import Taxonomy, taxonomy_rows
from harvestry.operators import catalog as cat
from harvestry.operators import alerts, freshness, history, listed, manifest, normalize, search, skills, spelling, text_index
from harvestry.operators.catalog import Catalog, TableChange
from harvestry.plans import cycles
from harvestry.plans.passes import harvest
from harvestry.portals import IT_CATEGORY, PORTAL_A, PORTAL_B
from harvestry.session import DEFAULT_AS_OF, ts_lit
from harvestry.sources import details, listings, payloads as pl
from harvestry.session import materialize
from harvestry.sources.store import CatalogStore, default_store_root, roundtrip
from harvestry.sources.tables import Tables

AS_OF = DEFAULT_AS_OF
DEFAULT_DICT = 1
EDITED_DICT = 3
EXTENDED_DICT = 2
CLAIM_SIZE = 20
# Times of three passes of the workers: two hours apart, when leases end, and five days later, when refreshes are due.
PASSES = (AS_OF, AS_OF + dt.timedelta(hours=2), AS_OF + dt.timedelta(days=5))

# Example arguments of the search jobs.
PHRASES = ("python izstrādātājs", "devops kubernetes linux", "datu analītiķis")
SEARCH_EXAMPLE = dict(source=PORTAL_A.website, include_expired=False, min_salary=1000, max_salary=3000,
                      remote_job=True, max_age=60)


def _t(spark: SparkSession, root: str, store_root: str | None = None) -> Tables:
    """The tables under root; with store_root, the catalog's latest version there takes their place."""
    return Tables(spark, root, CatalogStore(spark, store_root) if store_root else None)


def _taxonomy(t: Tables, dict_id: int) -> Taxonomy:
    return Taxonomy.from_scan(taxonomy_rows(t.keyword_dicts), dict_id)


def _catalog(t: Tables) -> Catalog:
    return Catalog.from_tables(t)


def _publish(t: Tables, name: str, tables: dict[str, DataFrame], changes: dict[str, TableChange] | None = None) -> None:
    """Publish new table states as the next version of the job's store, or of a fresh one in the checkpoint folder.

    A store that is still empty adopts the catalog under root, so only changes are written.
    """
    store = t.store or CatalogStore(t.spark, default_store_root(t.spark, name))
    store.adopt({n: f"{t.root}/{n}.parquet" for n in schemas.CATALOG_TABLES})
    store.publish(tables, uuid.uuid4().hex, changes)


def _accepted(t: Tables, dict_id: int = DEFAULT_DICT) -> DataFrame:
    return normalize.normalize_all(t.details, t.attachments, t.ocr_text, _taxonomy(t, dict_id))


def _batch(t: Tables, dict_id: int = DEFAULT_DICT) -> DataFrame:
    src = t.sources.select(F.col("id").alias("web_source"), "website")
    return _accepted(t, dict_id).join(cat.lookup_side(src), "website")


# ------------------------------------------------------------------- scans


def source_resolve(spark, root):
    t = _t(spark, root)
    return cat.source_resolve(t.payloads.select("website").distinct(), t.sources)


def payload_redelivery_dedup(spark, root):
    return pl.dedup_redeliveries(_t(spark, root).payloads)


def latest_detail_payloads(spark, root, as_of=AS_OF):
    return pl.latest_detail_payloads(_t(spark, root).payloads, ts_lit(as_of))


def listing_category_scan(spark, root, category=IT_CATEGORY):
    return listings.listing_category_scan(_t(spark, root).payloads, category=category)


def listing_paged_scan(spark, root):
    return listings.listing_paged_scan(_t(spark, root).payloads)


def page_build_id(spark, root):
    return listings.page_build_id(_t(spark, root).payloads)


def detail_scan_nested(spark, root):
    return details.detail_scan_nested(_t(spark, root).details)


def detail_scan_flat(spark, root):
    return details.detail_scan_flat(_t(spark, root).details)


def taxonomy_scan(spark, root):
    return taxonomy_rows(_t(spark, root).keyword_dicts)


# --------------------------------------------------------- field derivations


def _found_rows(df: DataFrame, *cols) -> DataFrame:
    """Rows of a feature frame whose advert was found, projected to cols first."""
    return keep_where(df.select(*cols, "found"), "found").drop("found")


def _nested(t: Tables) -> DataFrame:
    return normalize.nested_features(t.details, t.attachments, t.ocr_text)


def _flat(t: Tables) -> DataFrame:
    return normalize.flat_features(t.details)


def description_select(spark, root):
    t = _t(spark, root)
    d = normalize.description_select(details.parse_nested(t.details))
    return _found_rows(d, "fetch_id", "web_id", F.col("desc_source").alias("source"), "raw_description")


def attachment_ocr_plan(spark, root):
    t = _t(spark, root)
    return normalize.attachment_ocr_plan(details.parse_nested(t.details), t.attachments)


def attachment_text_merge(spark, root):
    t = _t(spark, root)
    cols = ["fetch_id", "web_id", "merged_description", "ocr_used"]
    return keep_where(_nested(t).select(*cols, "found", "desc_source"),
                      F.col("found") & (F.col("desc_source") != "reject")).select(*cols)


def html_to_text(spark, root):
    t = _t(spark, root)
    cols = ["fetch_id", "website", "web_id", F.col("stripped_description").alias("text")]
    a = keep_where(_nested(t).select(*cols, "found", "desc_source"),
                   F.col("found") & (F.col("desc_source") != "reject")).drop("found", "desc_source")
    b = keep_where(_flat(t).select(*cols, "found"), F.col("found") & F.col("text").isNotNull()).drop("found")
    return a.unionByName(b)


def search_text_assemble(spark, root):
    t = _t(spark, root)
    cols = ["fetch_id", "website", "web_id", "text_to_tag"]
    return keep_where(_nested(t).select(*cols), F.col("text_to_tag").isNotNull()).unionByName(
        keep_where(_flat(t).select(*cols), F.col("text_to_tag").isNotNull()))


def language_list(spark, root):
    t = _t(spark, root)
    cols = ["fetch_id", "website", "web_id", "languages"]
    return _found_rows(normalize.nested_fields(t.details), *cols).unionByName(_found_rows(_flat(t), *cols))


def salary_bounds(spark, root):
    return _found_rows(normalize.nested_fields(_t(spark, root).details),
                       "fetch_id", "web_id", F.col("salary_valid").alias("valid"), "salary_min", "salary_max",
                       F.col("hourly_rate").alias("is_hourly_rate"))


def salary_range_split(spark, root):
    return _found_rows(_flat(_t(spark, root)),
                       "fetch_id", "web_id", F.col("salary_valid").alias("valid"), "salary_min", "salary_max")


def address_split(spark, root):
    return _found_rows(_flat(_t(spark, root)), "fetch_id", "web_id", "country_code", "city_name")


def posting_dates_flags(spark, root):
    t = _t(spark, root)
    cols = ["fetch_id", "web_id", "published", "expires", "dates_valid", "remote"]
    return _found_rows(normalize.nested_fields(t.details), *cols).unionByName(_found_rows(_flat(t), *cols))


def location_lookup(spark, root):
    return _found_rows(normalize.nested_fields(_t(spark, root).details), "fetch_id", "web_id", "country_found", "country_code", "city_name")


def summarize_postings(spark, root, dict_id=DEFAULT_DICT):
    t = _t(spark, root)
    cols = ["fetch_id", "website", "web_id", "text_to_tag", "languages"]
    rows = keep_where(_nested(t).select(*cols), F.col("text_to_tag").isNotNull()).unionByName(
        keep_where(_flat(t).select(*cols), F.col("text_to_tag").isNotNull()))
    s = normalize.summarize(rows, _taxonomy(t, dict_id))
    return s.select("fetch_id", "website", "web_id", *[F.col("summarized_description." + f).alias(f) for f in
                                                        search.SUMMARY_FIELDS])


def normalize_nested(spark, root, dict_id=DEFAULT_DICT, publish=True):
    """Accepted nested-format postings; rejected records go to the quarantine table."""
    t = _t(spark, root)
    if publish:
        _publish(t, "normalize-nested", {"quarantine": normalize.feature_rejects(normalize.nested_fields(t.details))})
    return normalize.normalize_nested(t.details, t.attachments, t.ocr_text, _taxonomy(t, dict_id)).select(
        *schemas.POSTING_COLUMNS)


def normalize_flat(spark, root, dict_id=DEFAULT_DICT, publish=True):
    """Accepted flat-format postings; rejected records go to the quarantine table."""
    t = _t(spark, root)
    if publish:
        _publish(t, "normalize-flat", {"quarantine": normalize.feature_rejects(_flat(t))})
    return normalize.normalize_flat(t.details, _taxonomy(t, dict_id)).select(*schemas.POSTING_COLUMNS)


def postings_union(spark, root):
    cols = [c for c in schemas.POSTING_COLUMNS if c != "summarized_description"]
    return _accepted(_t(spark, root)).select(*cols)


def payload_quarantine(spark, root, publish=True):
    """A verdict per landed detail; rejected payloads are written to the quarantine table."""
    t = _t(spark, root)
    verdicts = materialize(normalize.judge_details(t.details, t.attachments, t.ocr_text).select(
        "fetch_id", "website", "web_id", "accepted", "reject_reason"))
    if publish:
        _publish(t, "payload-quarantine", {"quarantine": verdicts.where(~F.col("accepted"))})
    return verdicts


def posting_history(spark, root):
    """Every advert's versions over time, from all landed details."""
    t = _t(spark, root)
    return history.posting_versions(normalize.untagged_postings(t.details, t.attachments, t.ocr_text))


# ------------------------------------------------------------- text queries


def clean_text(spark, root):
    return search.clean_descriptions(_t(spark, root).vacancies)


def keyword_tags(spark, root, dict_id=DEFAULT_DICT):
    t = _t(spark, root)
    return search.keyword_tags(t.vacancies, _taxonomy(t, dict_id))


def keyword_tags_large_dictionary(spark, root):
    return keyword_tags(spark, root, dict_id=EXTENDED_DICT)


def experience_years(spark, root):
    return search.experience_years(_t(spark, root).vacancies)


def experience_years_inflected(spark, root):
    return search.experience_years(_t(spark, root).vacancies, inflected=True)


def summary_json(spark, root):
    return search.summary_json(_t(spark, root).vacancies)


def relevance_filter(spark, root):
    return search.relevance_filter(_t(spark, root).vacancies)


def relevance_prune(spark, root, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    deleted, _ = search.relevance_prune(t.vacancies)
    if publish:
        _publish(t, "relevance-prune", {}, {"vacancies": TableChange(removed=deleted)})
    return deleted


def retag_catalog(spark, root, dict_id=EDITED_DICT, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    summaries = materialize(search.retag(t.vacancies, _taxonomy(t, dict_id)))
    if publish:
        _publish(t, "retag-catalog", {"vacancies": search.with_summaries(t.vacancies, summaries)})
    return summaries


def dictionary_impact(spark, root, edited_file, dict_id=DEFAULT_DICT, store_root=None):
    """Postings that each skill label gains or loses if the dictionary in edited_file takes the place of dict_id's."""
    t = _t(spark, root, store_root)
    return search.dictionary_impact(t.vacancies, _taxonomy(t, dict_id), Taxonomy.from_file(spark, edited_file))


def dictionary_gaps(spark, root, dict_id=DEFAULT_DICT):
    """Skills that employers name in the portals' skill fields but the dictionary has no label for."""
    t = _t(spark, root)
    return skills.unknown_skills(normalize.named_skills(t.details), _taxonomy(t, dict_id))


def skill_trend(spark, root, as_of=AS_OF, dict_id=DEFAULT_DICT):
    """Open adverts and salaries per skill and week, from all landed details."""
    return skills.skill_trend(_accepted(_t(spark, root), dict_id), as_of)


def repeated_postings(spark, root, store_root=None):
    """Groups of stored postings that advertise one job."""
    return spelling.repeated_postings(_t(spark, root, store_root).vacancies)


# --------------------------------------------------------------- catalog ops


def dimension_upsert(spark, root, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    added, _ = cat.dimension_upsert(_catalog(t), normalize.posting_names(t.details))
    if publish:
        _publish(t, "dimension-upsert", {}, cat.added_names(added))
    return added


def dimension_merge(spark, root, publish=True, store_root=None):
    """Merge employer and city names that are only spelled differently, those of all landed details included.

    A store remembers the spellings that it merged, so details that still use them don't bring them back.
    """
    t, spelled = _t(spark, root, store_root), "merged_names"
    catalog, dims = _catalog(t), cat.DIMENSIONS
    seen = catalog
    if t.store and t.store.latest() and spelled in t.store.latest()["tables"]:
        before = t.store.read(spelled)
        seen = catalog.with_(**{
            dims[d][0]: getattr(catalog, dims[d][0]).unionByName(
                before.where(F.col("dimension") == d).select("id", F.col("name").alias(dims[d][1]))) for d in spelling.MERGED})
    new_names = cat.added_names(cat.dimension_upsert(seen, normalize.posting_names(t.details))[0])
    grown = catalog.with_(**{n: change.applied_to(getattr(catalog, n)) for n, change in new_names.items()})
    merged = materialize(spelling.other_spellings(grown))
    if publish:
        _publish(t, "dimension-merge", {}, {**spelling.merge_changes(t.vacancies, new_names, merged),
                                            spelled: cat.TableChange(added=merged)})
    return merged


def dimension_encode(spark, root):
    t = _t(spark, root)
    batch = _accepted(t)
    _, catalog = cat.dimension_upsert(_catalog(t), batch)
    return cat.dimension_encode(batch, catalog).select("fetch_id", "employer_id", "country_id", "city_id")


def queue_enqueue(spark, root, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    src = t.sources.select(F.col("id").alias("web_source"), "website")
    a = listings.listing_category_scan(t.payloads).select(F.lit(PORTAL_A.website).alias("website"), "web_id")
    b = listings.listing_paged_scan(t.payloads).select(F.lit(PORTAL_B.website).alias("website"), "web_id")
    listed = a.unionByName(b).join(cat.lookup_side(src), "website").withColumnRenamed("web_id", "vacancy_web_id")
    new_rows = cat.queue_enqueue(listed, t.vacancies, t.unscanned_vacancies).select(
        "id", "web_source", "vacancy_web_id", "last_checked")
    if publish:
        new_rows = materialize(new_rows)
        _publish(t, "queue-enqueue", {}, {"unscanned_vacancies": TableChange(added=new_rows)})
    return new_rows


def source_register(spark, root, websites=("darbi-delta.example", PORTAL_A.website, "darbi-delta.example")):
    return cat.source_register(_t(spark, root).sources, list(websites))


def source_mark_scanning(spark, root, as_of=AS_OF, changes=None):
    changes = changes if changes is not None else [
        (PORTAL_A.website, True), (PORTAL_B.website, False), ("nope.example", False)]
    return cat.source_mark_scanning(_t(spark, root).sources, changes, as_of)


def vacancy_insert(spark, root, as_of=AS_OF, dict_id=DEFAULT_DICT, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    batch = materialize(_batch(t, dict_id))
    names, catalog = cat.dimension_upsert(_catalog(t), batch)
    inserted, _ = cat.vacancy_insert(catalog, batch, as_of, upsert_dimensions=False)
    if publish:
        _publish(t, "vacancy-insert", {}, {"vacancies": TableChange(added=inserted), **cat.added_names(names)})
    return inserted


def vacancy_update(spark, root, as_of=AS_OF, dict_id=DEFAULT_DICT, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    batch = materialize(_batch(t, dict_id))
    names, catalog = cat.dimension_upsert(_catalog(t), batch)
    updates = materialize(cat.vacancy_update(catalog, batch, as_of, upsert_dimensions=False)[0])
    if publish:
        _publish(t, "vacancy-update", {}, {"vacancies": TableChange(replaced=updates), **cat.added_names(names)})
    return updates


def _ids(spark, ids) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


def vacancy_delete(spark, root, ids=None, publish=True, store_root=None):
    """Delete the postings with these ids; by default those that were never summarised."""
    t = _t(spark, root, store_root)
    v = t.vacancies
    ids = _ids(spark, ids) if ids is not None else v.where(F.col("summarized_description").isNull()).select("id")
    remaining = cat.vacancy_delete(v, ids)
    if publish:
        _publish(t, "vacancy-delete", {}, {"vacancies": TableChange(removed=ids)})
    return remaining.select("id", "web_source", "vacancy_web_id", "last_checked")


def queue_ack(spark, root, ids=None, publish=True, store_root=None):
    """Remove the queue rows with these ids; by default those whose advert is stored."""
    t = _t(spark, root, store_root)
    q = t.unscanned_vacancies
    stored = t.vacancies.select("web_source", "vacancy_web_id")
    ids = _ids(spark, ids) if ids is not None else q.join(stored, ["web_source", "vacancy_web_id"], "left_semi").select("id")
    remaining = cat.queue_ack(q, ids)
    if publish:
        _publish(t, "queue-ack", {}, {"unscanned_vacancies": TableChange(removed=ids)})
    return remaining


def catalog_constraint_check(spark, root):
    return cat.catalog_constraint_check(_catalog(_t(spark, root)))


def catalog_snapshot_diff(spark, root, store_root=None, older=None, newer=None):
    """Rows that differ between two versions of the catalog.

    With store_root and two version numbers, these versions are compared; otherwise the
    tables ending in _before are published as one version and the current ones as the next.
    """
    store = CatalogStore(spark, store_root or default_store_root(spark, "snapshots"))
    if older is None or newer is None:
        before = {n: spark.read.schema(s).parquet(f"{root}/{n}_before.parquet") for n, s in schemas.CATALOG_TABLES.items()}
        older = store.publish(before, uuid.uuid4().hex)
        newer = store.publish(_catalog(_t(spark, root)).as_dict(), uuid.uuid4().hex)
    return history.snapshot_diff(store.catalog(older), store.catalog(newer))


def catalog_roundtrip(spark, root):
    return roundtrip(spark, _catalog(_t(spark, root)), default_store_root(spark, "roundtrip"))


# ------------------------------------------------------------------ freshness


def sources_stale(spark, root, as_of=AS_OF):
    return freshness.sources_stale(_t(spark, root).sources, as_of)


def queue_claim(spark, root, as_of=AS_OF, n=CLAIM_SIZE, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    claimed, _ = freshness.queue_claim(t.unscanned_vacancies, as_of, n)
    if publish:
        claimed = materialize(claimed)
        leases = freshness.leased(t.unscanned_vacancies, claimed.withColumnRenamed("queue_id", "id"), as_of)
        _publish(t, "queue-claim", {}, {"unscanned_vacancies": leases})
    return claimed


def refresh_claim(spark, root, as_of=AS_OF, n=CLAIM_SIZE, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    claimed, _ = freshness.refresh_claim(t.vacancies, as_of, n)
    if publish:
        claimed = materialize(claimed)
        leases = freshness.leased(t.vacancies, claimed.withColumnRenamed("vacancy_id", "id"),
                                  as_of - freshness.REFRESH_LEASE_STAMP)
        _publish(t, "refresh-claim", {}, {"vacancies": leases})
    return claimed


def queue_drain_rounds(spark, root, as_of=AS_OF, n=CLAIM_SIZE):
    return freshness.queue_drain_rounds(_t(spark, root).unscanned_vacancies, as_of, n)


def fetch_manifest(spark, root, as_of=AS_OF, n=None):
    t = _t(spark, root)
    return manifest.fetch_manifest(_catalog(t), t.payloads, as_of, n)


def attachment_manifest(spark, root):
    t = _t(spark, root)
    return manifest.attachment_manifest(t.payloads, t.attachments)


def withdrawn_postings(spark, root, as_of=AS_OF, store_root=None):
    """Stored postings that look open although their portal no longer lists them."""
    t = _t(spark, root, store_root)
    return listed.withdrawn_postings(
        t.vacancies, listed.listed_adverts(t.payloads, t.sources, category=None, as_of=ts_lit(as_of)), as_of)


def harvest_funnel(spark, root, store_root=None):
    """Per source and week, how many newly listed adverts were fetched, accepted and stored, and how long they waited."""
    t = _t(spark, root, store_root)
    return listed.harvest_funnel(listed.listed_adverts(t.payloads, t.sources),
                                 normalize.judge_details(t.details, t.attachments, t.ocr_text), t.vacancies)


# --------------------------------------------------------------------- search


def _search_args(given: dict, **example) -> dict:
    """The caller's arguments, or the example's if there are none; what a caller leaves out adds no filter."""
    return given or example


def search_time_window(spark, root, as_of=AS_OF, **params):
    v = _t(spark, root).vacancies
    args = _search_args(params, include_expired=False, max_age=30)
    return v.where(search.time_window_predicate(**args, as_of=as_of)).select("id", "published", "expires")


def search_dimension_sets(spark, root, **params):
    v = _t(spark, root).vacancies
    args = _search_args(params, employers=[1, 2, 3], countries=[1], cities=[])
    return v.where(search.dimension_sets_predicate(**args)).select(
        "id", "employer", "country", "city")


def search_salary_flags(spark, root, **params):
    v = _t(spark, root).vacancies
    pred = search.salary_flags_predicate(**_search_args(
        params, min_salary=1000, max_salary=2000, salary_hourly=False, remote_job=True))
    return v.where(pred).select("id", "salary_min", "salary_max", "is_hourly_rate", "remote")


def vacancy_search(spark, root, as_of=AS_OF, **params):
    t = _t(spark, root)
    args = dict(_search_args(params, **SEARCH_EXAMPLE))
    source = args.pop("source", PORTAL_A.website)
    return search.vacancy_search(t.vacancies, t.sources, source, as_of=as_of, **args)


def search_named_results(spark, root, as_of=AS_OF, **params):
    t = _t(spark, root)
    args = dict(_search_args(params, **SEARCH_EXAMPLE))
    source = args.pop("source", PORTAL_A.website)
    return search.search_named_results(_catalog(t), source, as_of=as_of, **args)


def text_search(spark, root, phrases=PHRASES, k=20, as_of=AS_OF, store_root=None):
    """The k best open postings for each phrase; the word index stays in the store for later searches."""
    store = CatalogStore(spark, store_root or default_store_root(spark, "text-search"))
    store.adopt({n: f"{root}/{n}.parquet" for n in schemas.CATALOG_TABLES})
    text_index.keep_index(store)
    return text_index.text_search(store, list(phrases), k, as_of)


def search_alerts(spark, root, searches_file, as_of=AS_OF, as_of_before=AS_OF - dt.timedelta(days=1), store_root=None,
                  older=None, newer=None):
    """Postings that saved searches find now but did not find before.

    With store_root and two version numbers, these versions of the catalog are compared;
    otherwise the tables vacancies_before and vacancies.
    """
    t = _t(spark, root, store_root)
    if older is None or newer is None:
        before, now = spark.read.schema(schemas.VACANCIES).parquet(f"{root}/vacancies_before.parquet"), t.vacancies
    else:
        before, now = t.store.read("vacancies", older), t.store.read("vacancies", newer)
    return alerts.search_alerts(before, now, alerts.read_searches(spark, searches_file), t.sources, as_of_before, as_of)


def skill_demand(spark, root, as_of=AS_OF):
    """Live postings per skill label and source, with remote share, salary and experience."""
    return search.skill_demand(_t(spark, root).vacancies, as_of)


def employer_postings(spark, root, as_of=AS_OF):
    """Postings per employer and source with live and remote counts and salary maxima."""
    return search.employer_postings(_catalog(_t(spark, root)), as_of)


def dimension_list(spark, root):
    return search.dimension_list(_catalog(_t(spark, root)))


# --------------------------------------------------------------------- cycles


def _finish(t: Tables, name: str, res: cycles.CycleResult, publish: bool) -> DataFrame:
    """Publish what a cycle changed and return its outcome rows."""
    if publish:
        _publish(t, name, res.tables, res.changes)
    return res.rows


def discovery_cycle(spark, root, as_of=AS_OF, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    return _finish(t, "discovery-cycle", cycles.discovery_cycle(_catalog(t), t.payloads, as_of), publish)


def ingest_cycle(spark, root, as_of=AS_OF, dict_id=DEFAULT_DICT, n=None, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    res = cycles.ingest_cycle(_catalog(t), t.payloads, t.attachments, t.ocr_text, _taxonomy(t, dict_id), as_of, n)
    return _finish(t, "ingest-cycle", res, publish)


def refresh_cycle(spark, root, as_of=AS_OF, dict_id=DEFAULT_DICT, n=None, publish=True, store_root=None):
    t = _t(spark, root, store_root)
    res = cycles.refresh_cycle(_catalog(t), t.payloads, t.attachments, t.ocr_text, _taxonomy(t, dict_id), as_of, n)
    return _finish(t, "refresh-cycle", res, publish)

def harvest_passes(spark, root, passes=PASSES, dict_id=DEFAULT_DICT, store_root=None):
    """Run discovery, ingest and refresh pass after pass on one store; returns what became of every advert."""
    t = Tables(spark, root, CatalogStore(spark, store_root or default_store_root(spark, "harvest-passes")))
    t.store.adopt({n: f"{root}/{n}.parquet" for n in schemas.CATALOG_TABLES})
    return harvest(t, _taxonomy(t, dict_id), passes)


# ------------------------------------------------------------------ streaming


def _stream_store(spark, name: str):
    from harvestry.sources.store import CatalogStore

    root = default_store_root(spark, name)
    return CatalogStore(spark, root), f"{root}/_stream_checkpoint"


def stream_ingest(spark, root, dict_id=DEFAULT_DICT, store_root=None, max_files_per_trigger=None):
    """Stream the payload table through the ingest micro-batches and return the final catalog by name."""
    from harvestry.sources.store import CatalogStore
    from harvestry.streaming import ingest

    t = _t(spark, root)
    if store_root is None:
        store, checkpoint = _stream_store(spark, "stream-ingest")
    else:
        store, checkpoint = CatalogStore(spark, store_root), f"{store_root}/_stream_checkpoint"
    ingest.seed_store(store, _catalog(t))
    ingest.run_stream_ingest(spark, f"{root}/payloads.parquet", store, t.attachments, t.ocr_text,
                             _taxonomy(t, dict_id), checkpoint, max_files_per_trigger)
    return ingest.catalog_view(store.catalog())


def quarantine_report(spark, root, dict_id=DEFAULT_DICT, store_root=None):
    """Rejected payloads per website, reason and day of the fetch, from the quarantine that the ingest stream writes."""
    store_root = store_root or default_store_root(spark, "quarantine-report")
    stream_ingest(spark, root, dict_id, store_root=store_root)
    rejected = spark.read.parquet(f"{store_root}/quarantine")
    return rejected.groupBy("website", "reject_reason", F.to_date("fetched_at").alias("day")).agg(
        F.countDistinct("fetch_id").alias("n_payloads"))


def stream_discovery(spark, root, store_root=None, max_files_per_trigger=None):
    """Stream listing payloads into the queue; return the queue rows the stream added."""
    from harvestry.sources.store import CatalogStore
    from harvestry.streaming import ingest

    t = _t(spark, root)
    if store_root is None:
        store, checkpoint = _stream_store(spark, "stream-discovery")
    else:
        store, checkpoint = CatalogStore(spark, store_root), f"{store_root}/_stream_checkpoint"
    start = _catalog(t)
    ingest.seed_store(store, start)
    ingest.run_stream_discovery(spark, f"{root}/payloads.parquet", store, checkpoint, max_files_per_trigger)
    final = store.read("unscanned_vacancies")
    added = final.join(start.unscanned_vacancies.select("web_source", "vacancy_web_id"),
                       ["web_source", "vacancy_web_id"], "left_anti")
    return added.select("web_source", "vacancy_web_id", "last_checked")
