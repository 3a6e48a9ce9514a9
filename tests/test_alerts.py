"""Alerts of saved searches, against one catalog search after another."""

import datetime as dt
import json

import pytest

from harvestry import schemas
from harvestry.operators import search
from harvestry.plans import jobs
from tests.conftest import data_dir

NOW, BEFORE = dt.datetime(2027, 1, 1), dt.datetime(2026, 12, 31)
A, B = "jobs-alpha.example", "vakances-beta.example"
SEARCHES = [
    {"source": A}, {"source": B, "max_age": 60, "cities": [1, 2]}, {"source": A, "cities": [None]}, {"source": A, "cities": None},
    {"source": A, "cities": [], "employers": [1, 2, 3, None]}, {"source": B, "countries": None, "include_expired": True},
    {"source": A, "min_salary": 1000, "max_salary": 2500.5, "remote_job": True}, {"source": B, "min_salary": None},
    {"source": A, "remote_job": None}, {"source": A, "max_age": None}, {"source": "nowhere.example"},
    {"source": B, "salary_hourly": False, "cities": [3, 3, None]},
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_single_searches(spark, tmp_path, folder):
    root, file, want = data_dir(folder), tmp_path / "searches.json", set()
    file.write_text("\n".join(json.dumps({"search_id": str(n), **s}) for n, s in enumerate(SEARCHES)))
    sources = spark.read.parquet(f"{root}/sources.parquet")
    tables = [spark.read.schema(schemas.VACANCIES).parquet(f"{root}/{t}.parquet").cache() for t in ("vacancies_before", "vacancies")]
    stored = {(r.web_source, r.vacancy_web_id) for r in tables[0].collect()}
    for n, arguments in enumerate(SEARCHES):
        found = []
        for table, as_of in zip(tables, (BEFORE, NOW)):
            source = search.resolve_source_id(sources, arguments["source"])
            given = {k: v for k, v in arguments.items() if k != "source"}
            adverts = {}
            for r in table.where(search.search_predicate(source, as_of=as_of, **given)).collect():
                key = (r.web_source, r.vacancy_web_id)
                adverts[key] = min(r.id, adverts.get(key, r.id))
            found.append(adverts)
        want |= {(str(n), *a, i, "changed" if a in stored else "new") for a, i in found[1].items() if a not in found[0]}
    got = [tuple(r) for r in jobs.search_alerts(spark, root, str(file)).collect()]
    assert set(got) == want and len(got) == len(want) and want
