"""Withdrawn postings and the harvest funnel, against a reading of one listing at a time."""

import datetime as dt
import json
import statistics

import duckdb
import pytest

from harvestry.plans import jobs
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import A, B, expected

AS_OF = dt.datetime(2027, 1, 1)


def rows(root, table, columns, where="true"):
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM read_parquet('{root}/{table}.parquet') WHERE {where}").fetchall()


def scans_by_python(root, category, as_of=dt.datetime.max):
    """(website, scan_id) -> (time, ids) of every good scan that lists an advert."""
    pages = {}
    for website, scan, offset, status, at, raw in rows(
            root, "payloads", "website, scan_id, page_offset, status, fetched_at, body", "kind = 'listing' AND scan_id IS NOT NULL"):
        try:
            doc = json.loads(raw)
        except ValueError:
            continue
        items = doc if website == B else doc.get("vacancies") if website == A and isinstance(doc, dict) else None
        if status < 400 and at <= as_of and isinstance(items, list):
            pages.setdefault((website, scan), {}).setdefault(offset if website == B else 0, []).append((at, items))
    scans = {}
    for (website, scan), by_offset in pages.items():
        used, offset = [], 0
        while offset in by_offset:
            used += by_offset[offset]
            if website == A or any(len(items) < 100 for _at, items in by_offset[offset]):
                ids = {str(int(i["id"])) for _at, items in used for i in items if i.get("id") is not None
                       and (website == B or category is None or category in (i.get("categories") or []))}
                if ids:
                    scans[website, scan] = min(at for at, _items in used), ids
                break
            offset += 100
    return scans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_postings(spark, folder):
    root, times, seen = data_dir(folder), {}, {}
    sources = {w: i for i, w in rows(root, "sources", "id, website")}
    for (website, _scan), (at, ids) in scans_by_python(root, None, AS_OF).items():
        if website in sources:
            times.setdefault(sources[website], []).append(at)
            for i in ids:
                seen.setdefault((sources[website], i), []).append(at)
    want = set()
    for i, source, web_id, fetched, expires in rows(root, "vacancies", "id, web_source, vacancy_web_id, fetched_at, expires"):
        last = max([*seen.get((source, web_id), []), *([fetched] if fetched else [])], default=None)
        missed = sum(last is None or at > last for at in times.get(source, []))
        if missed and expires and expires > AS_OF:
            want.add((i, source, web_id, last, missed))
    got = [tuple(r) for r in jobs.withdrawn_postings(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harvest_funnel(spark, folder):
    root, first, groups = data_dir(folder), {}, {}
    sources = {w: i for i, w in rows(root, "sources", "id, website")}
    for (website, _scan), (at, ids) in scans_by_python(root, 10).items():
        for i in ids if website in sources else ():
            first[website, i] = min(at, first.get((website, i), at))
    accepted, fetches = expected(root), {}
    for fetch_id, website, web_id, at in rows(root, "payloads", "fetch_id, website, web_id, fetched_at", "kind = 'detail'"):
        fetches.setdefault((website, web_id), []).append((at, fetch_id in accepted))
    stored = set(rows(root, "vacancies", "web_source, vacancy_web_id"))
    for advert, at in first.items():
        source = sources[advert[0]]
        good = [t for t, ok in fetches.get(advert, []) if ok]
        wait = max((min(good) - at).total_seconds() / 3600, 0) if good else None
        week = at.date() - dt.timedelta(days=at.weekday())
        groups.setdefault((source, week), []).append((advert in fetches, wait, (source, advert[1]) in stored))
    want = {}
    for key, adverts in groups.items():
        waits = [w for _f, w, _s in adverts if w is not None]
        want[key] = (len(adverts), sum(f for f, _w, _s in adverts), len(waits), sum(s for _f, _w, s in adverts),
                     pytest.approx(statistics.median(waits)) if waits else None)
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.harvest_funnel(spark, root).collect()} == want and want
