"""Plan shapes that matter at scale: pushed filters, no Python, no needless shuffles."""

from harvestry.plans import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The formatted physical plan, as df.explain("formatted") prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_search_filters_reach_the_scan(spark):
    text = plan_text(jobs.vacancy_search(spark, data_dir("sf0.01")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "GreaterThan(expires" in pushed[0] and "EqualTo(web_source" in pushed[0]


def test_claim_due_test_is_pushed_down(spark):
    text = plan_text(jobs.queue_claim(spark, data_dir("sf0.01"), publish=False))
    assert "LessThanOrEqual(last_checked" in text


def test_text_jobs_use_no_python(spark):
    root = data_dir("sf0.01")
    for df in (jobs.keyword_tags(spark, root), jobs.experience_years(spark, root), jobs.clean_text(spark, root),
               jobs.normalize_nested(spark, root, publish=False), jobs.normalize_flat(spark, root, publish=False)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_default_dictionary_tagging_needs_no_shuffle(spark):
    text = plan_text(jobs.keyword_tags(spark, data_dir("sf0.01")))
    assert "Exchange" not in text


def test_large_dictionary_is_broadcast(spark):
    text = plan_text(jobs.keyword_tags_large_dictionary(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_listing_bodies_are_parsed_once(spark):
    import datetime as dt

    from harvestry import schemas
    from harvestry.portals import PORTAL_A, PORTAL_B
    from harvestry.sources import listings

    at = dt.datetime(2026, 12, 1)
    rows = [{"fetch_id": n, "website": portal.website, "kind": "listing", "scan_id": n, "page_offset": 0, "fetched_at": at,
             "landed_at": at, "status": 200, "body": body}
            for n, portal, body in [(1, PORTAL_A, '{"vacancies": [{"id": 7, "categories": ["1"]}]}'), (2, PORTAL_B, '[{"id": 8}]')]]
    payloads = spark.createDataFrame([[r.get(c) for c in schemas.PAYLOADS.names] for r in rows], schemas.PAYLOADS)
    for scans, web_id in ((listings.category_scans(payloads, category=None), "7"), (listings.paged_scans(payloads), "8")):
        assert [r.web_id for r in scans["ids"].collect()] == [web_id]
        assert [r.good for r in scans["scans"].collect()] == [True]
        assert not any("from_json" in plan_text(df) for df in scans.values())
