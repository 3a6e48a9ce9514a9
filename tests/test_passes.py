"""Passes of the three cycles on one lasting catalog, against a row-at-a-time run of the same rules."""

import datetime as dt

import duckdb
import pytest

from harvestry.operators.catalog import Catalog
from harvestry.plans import jobs
from harvestry.sources.store import CatalogStore
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import expected, listed_by_python_from, reject_reason

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def passes_by_python(root, passes):
    con, postings = duckdb.connect(), expected(root)
    table = lambda name, cols: con.execute(f"SELECT {cols} FROM read_parquet('{root}/{name}.parquet')").fetchall()
    sources = {r[0]: list(r[1:]) for r in table("sources", "id, website, scanning, status_updated, rescan_interval_s, scanning_time_s")}
    queue = {(s, w): checked for s, w, checked in table("unscanned_vacancies", "web_source, vacancy_web_id, last_checked")}
    stored = {(s, w): [checked, expires, fetched] for s, w, checked, expires, fetched in table(
        "vacancies", "web_source, vacancy_web_id, last_checked, expires, fetched_at")}
    fetches = {}
    for fetch_id, website, web_id, fetched, status, body in con.execute(
            f"SELECT DISTINCT fetch_id, website, web_id, fetched_at, status, body FROM read_parquet('{root}/payloads.parquet') "
            "WHERE kind = 'detail'").fetchall():
        reason = reject_reason(website, web_id, status, body, postings, fetch_id)
        fetches.setdefault((website, web_id), []).append((fetched, fetch_id, reason))

    def newest(key, after=dt.datetime.min):
        found = [f for f in fetches.get((sources[key[0]][0], key[1]), []) if after < f[0] <= now]
        return max(found, default=None)

    out = set()
    for now in passes:
        listed = listed_by_python_from(con, f"(SELECT * FROM read_parquet('{root}/payloads.parquet') WHERE fetched_at <= '{now}')")
        for source, row in sources.items():
            website, scanning, updated, rescan, limit = row
            wait = rescan if scanning is False else limit if scanning is True else None
            ids = {i for w, _scan, i in listed if w == website}
            if updated is None or wait is None or now < updated + dt.timedelta(seconds=wait) or not ids:
                continue
            row[1:3] = False, now
            for key in {(source, i) for i in ids} - queue.keys() - stored.keys():
                queue[key] = dt.datetime(1970, 1, 1)
                out.add((now, "discovery", *key, "queued"))
        for key in [k for k, checked in queue.items() if checked is not None and checked <= now - 2 * HOUR]:
            found = newest(key)
            if not found:
                outcome, queue[key] = "no_payload", now
            else:
                outcome = "rejected" if found[2] else "already_stored" if key in stored else "inserted"
                del queue[key]
                if outcome == "inserted":
                    stored[key] = [now, postings[found[1]]["expires"], found[0]]
            out.add((now, "ingest", *key, outcome))
        for key, row in stored.items():
            checked, expires, fetched = row
            if checked is None or checked > now - 5 * DAY or (expires is not None and expires < now - DAY):
                continue
            found = newest(key, fetched or dt.datetime.min)
            outcome = "no_payload" if not found else "rejected" if found[2] else "updated"
            row[0] = now - 118 * HOUR
            if outcome == "updated":
                row[:] = [now, postings[found[1]]["expires"], found[0]]
            out.add((now, "refresh", *key, outcome))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passes_match_row_at_a_time_run(spark, folder):
    rows = [tuple(r) for r in jobs.harvest_passes(spark, data_dir(folder)).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == passes_by_python(data_dir(folder), jobs.PASSES)


def test_passes_resume_after_a_cut_and_repeat_without_new_rows(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    catalog = lambda path: {n: df.count() for n, df in CatalogStore(spark, path).catalog().as_dict().items()}
    one, each = str(tmp_path / "one"), str(tmp_path / "each")
    whole = {tuple(r) for r in jobs.harvest_passes(spark, root, store_root=one).collect()}

    publish, left = CatalogStore._mark, [3]

    def cut_off(store, version, *rest):
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("cut off before the marker was written")
        publish(store, version, *rest)

    monkeypatch.setattr(CatalogStore, "_mark", cut_off)
    with pytest.raises(RuntimeError):
        jobs.harvest_passes(spark, root, jobs.PASSES[:1], store_root=each)
    rows = [tuple(r) for at in jobs.PASSES for r in jobs.harvest_passes(spark, root, [at], store_root=each).collect()]
    assert len(rows) == len(whole) and set(rows) == whole
    assert catalog(each) == catalog(one)

    versions = len(CatalogStore(spark, each).markers())
    assert jobs.harvest_passes(spark, root, jobs.PASSES[-1:], store_root=each).count() == sum(
        r[0] == jobs.PASSES[-1] for r in whole)
    assert len(CatalogStore(spark, each).markers()) == versions
    with pytest.raises(ValueError):
        jobs.harvest_passes(spark, root, [jobs.PASSES[1] + HOUR], store_root=each)


def test_a_claim_leaves_the_table_in_place(spark, tmp_path):
    root, path = data_dir("sf0.01"), str(tmp_path)
    claimed = jobs.refresh_claim(spark, root, store_root=path)
    store = CatalogStore(spark, path)
    before, after = store.markers()[0]["tables"]["vacancies"], store.markers()[-1]["tables"]["vacancies"]
    part = after.removeprefix(before).strip("\n").split("\t")[0]
    assert after.startswith(before) and spark.read.parquet(part).count() == claimed.count()
    changes = jobs.catalog_snapshot_diff(spark, root, path, older=0, newer=1).collect()
    assert {r.row_id for r in changes} == {r.vacancy_id for r in claimed.collect()}
    assert {tuple(r.changed_columns) for r in changes} == {("last_checked",)}
    assert isinstance(store.catalog(), Catalog) and store.read("vacancies").count() == store.read("vacancies", 0).count()
