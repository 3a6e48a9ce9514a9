"""Versions of adverts over time, against a reading of each advert's details one after another."""

import datetime as dt
import random

import duckdb
import pytest

from harvestry import schemas
from harvestry.operators.history import TRACKED, posting_versions
from harvestry.plans import jobs
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import expected


def versions_by_python(details):
    """details: (website, web_id, fetched_at, fetch_id, tracked values)."""
    adverts = {}
    for website, web_id, *rest in details:
        if web_id is not None:
            adverts.setdefault((website, web_id), []).append(rest)
    for advert, rows in adverts.items():
        versions = []
        for fetched, _fetch_id, values in sorted(rows, key=lambda r: r[:2]):
            last = versions[-1] if versions else None
            if last and last[4] == values:
                last[2] += 1
                continue
            changed = tuple(c for c, a, b in zip(TRACKED, last[4], values) if a != b) if last else ()
            if last:
                last[1] = fetched
            versions.append([fetched, None, 1, changed, values])
        yield from ((*advert, n, *v[:4], *v[4]) for n, v in enumerate(versions, 1))


def rows_of(df):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_of_landed_adverts(spark, folder):
    root = data_dir(folder)
    postings = expected(root)
    details = [(w, i, at, f, tuple(postings[f][c] for c in TRACKED)) for f, w, i, at in duckdb.sql(
        f"SELECT DISTINCT fetch_id, website, web_id, fetched_at FROM read_parquet('{root}/payloads.parquet')").fetchall()
        if f in postings]
    assert rows_of(jobs.posting_history(spark, root)) == set(versions_by_python(details))


def test_one_advert_with_a_third_of_all_details(spark):
    rng, fields = random.Random(3), schemas.POSTING.fieldNames()
    rows = []
    for fetch_id in range(3000):
        web_id = rng.choice(["hot", str(rng.randrange(400)), str(rng.randrange(400)), None][:3 + (fetch_id % 50 == 0)])
        values = {"website": rng.choice("ab") if web_id != "hot" else "a", "fetch_id": fetch_id, "web_id": web_id,
                  "fetched_at": dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(500)),
                  "title": rng.choice(["x", "x", "X", None]), "salary_min": rng.choice([1.0, 1.0, None]), "description": "d"}
        rows.append(tuple(values.get(f) for f in fields))
    postings = spark.createDataFrame(rows, schemas.POSTING).repartition(7)
    at = fields.index
    details = [(r[at("website")], r[at("web_id")], r[at("fetched_at")], r[at("fetch_id")], tuple(r[at(c)] for c in TRACKED)) for r in rows]
    assert rows_of(posting_versions(postings)) == set(versions_by_python(details))
    assert posting_versions(postings.limit(0)).collect() == []
