"""Adverts without an image file, and adverts that are fetched very often, are dealt over all tasks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.operators import normalize
from harvestry.plans import jobs
from harvestry.portals import PORTAL_A

WHEN = dt.datetime(2026, 12, 1)
N = 200


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Tables with made-up adverts; every fiftieth has an image file, and it is the same one."""
    def body(i):
        file = {"fileId": "f"} if i % 50 == 0 else None
        advert = {"position": "Python", "employerName": "E", "settings": {"keywords": [], "dateStart": "2026-12-01T00:00:00Z",
                  "dateTo": "2027-02-01T00:00:00Z"}, "skills": [], "languages": [],
                  "details": {"standardDetails": [{"content": "text"}], "fileDetails": file},
                  "highlights": {"location": {"countryId": 1, "townId": 1}, "salaryFrom": 1, "salaryTo": 2, "ratePer": "MONTHLY"}}
        return json.dumps({"pageProps": {"vacancy": {str(i): advert},
                                         "locations": {"countries": {"1": {"iso": "LV"}}, "towns": [{"id": 1, "name": "R"}]}}})

    rows = {"payloads": [(i, PORTAL_A.website, "detail", str(i), None, None, WHEN, WHEN, 200, body(i)) for i in range(N)],
            "attachments": [("f", "0", WHEN, 200, "image/png")], "ocr_text": [("f", "eng+lav", "read")],
            "sources": [(1, PORTAL_A.website, False, WHEN, 1, 1)],
            "keyword_dicts": [(1, "d", '{"technologies": {"Python": ["python"]}}')]}
    path = tmp_path_factory.mktemp("tables")
    for name, schema in schemas.ALL_TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture
def shuffled(spark):
    """Joins as on tables too large to be broadcast."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job", [
    "dimension_encode",
    "normalize_nested",
    "postings_union",
    "skill_trend",
    "vacancy_insert",
    "vacancy_update",
    "summarize_postings",
    "search_text_assemble",
    "html_to_text",
    "attachment_text_merge",
    "posting_history",
])
def test_adverts_without_a_file_are_dealt_over_all_tasks(spark, root, shuffled, monkeypatch, job):
    merged, merge = [], normalize.attachment_text_merge
    monkeypatch.setattr(normalize, "attachment_text_merge", lambda *a: merged.append(merge(*a)) or merged[-1])
    getattr(jobs, job)(spark, root)
    rows = merged[0].groupBy(F.spark_partition_id()).agg(F.count("*"), F.count_if("ocr_used")).collect()
    assert sum(r[1] for r in rows) == N and sum(r[2] for r in rows) == N // 50
    assert max(r[1] for r in rows) < N / 2
