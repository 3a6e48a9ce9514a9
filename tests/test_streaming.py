"""Streams: the final catalog does not depend on how files split into micro-batches,
and restarts and replays change nothing."""

import os
import tempfile

import duckdb
import pytest

from harvestry.plans import jobs
from harvestry.sources.store import CatalogStore
from harvestry.streaming import ingest
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import expected, listed_by_python

TABLES = ["attachments", "ocr_text", "sources", "keyword_dicts", "employers", "cities", "countries", "vacancies",
          "unscanned_vacancies"]


def _split_root(spark, src: str, parts: int) -> str:
    """A copy of the tables under a new folder, with payloads split into files in landing order."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    for name in TABLES:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    payloads = spark.read.parquet(f"{src}/payloads.parquet")
    payloads.repartitionByRange(parts, "landed_at", "fetch_id").write.parquet(f"{root}/payloads.parquet")
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_is_independent_of_batching_and_restartable(spark):
    src = data_dir("sf0.001")
    root = _split_root(spark, src, 3)
    one_batch = _rows(jobs.stream_ingest(spark, src))
    store_root = tempfile.mkdtemp(prefix="stream-store-")
    many = _rows(jobs.stream_ingest(spark, root, store_root=store_root, max_files_per_trigger=1))
    assert many == one_batch and len(many) > 0
    store = CatalogStore(spark, store_root)
    versions = len(store.markers())
    assert versions == 4  # the seed plus one version per file
    # Each batch adds parts to the tables that the seed wrote, and leaves those in place.
    for name in ("vacancies", "unscanned_vacancies", "employers", ingest.WAITING):
        parts = [m["tables"][name].split("\n") for m in store.markers()]
        assert [len(p) for p in parts] == [1, 2, 3, 4] and all(p == parts[-1][:len(p)] for p in parts)
    # A restart from the same checkpoint finds no new files and publishes nothing.
    again = _rows(jobs.stream_ingest(spark, root, store_root=store_root, max_files_per_trigger=1))
    assert again == many and len(store.markers()) == versions
    # Replaying an already published micro-batch is skipped.
    t = jobs._t(spark, root)
    ingest.apply_ingest_batch(store, t.payloads, 0, t.attachments, t.ocr_text, jobs._taxonomy(t, 1))
    assert len(store.markers()) == versions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ingest_matches_plain_python(spark, folder):
    root, postings, newest = data_dir(folder), expected(data_dir(folder)), {}

    def rows(table, columns):
        return duckdb.sql(f"SELECT DISTINCT {columns} FROM read_parquet('{root}/{table}.parquet')").fetchall()

    sources = {w: i for i, w in rows("sources", "id, website")}
    for fetch_id, website, web_id, at in rows("payloads", "fetch_id, website, web_id, fetched_at"):
        if fetch_id in postings and website in sources and web_id is not None:
            key = (sources[website], web_id)
            newest[key] = max(newest.get(key, (at, fetch_id)), (at, fetch_id))
    stored = {(s, w): (title, low, at) for s, w, title, low, at in rows(
        "vacancies", "web_source, vacancy_web_id, title, salary_min, fetched_at")}
    queued = {*rows("unscanned_vacancies", "web_source, vacancy_web_id"),
              *((sources[w], i) for w, _scan, i in listed_by_python(root) if w in sources)}
    want = dict(stored)
    for key, (at, fetch_id) in newest.items():
        if key in queued - stored.keys() or key in stored and (stored[key][2] is None or at > stored[key][2]):
            want[key] = (postings[fetch_id]["title"], postings[fetch_id]["salary_min"], at)
    got = jobs.stream_ingest(spark, root).select("web_source", "vacancy_web_id", "title", "salary_min", "fetched_at").collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want) > len(stored)


def test_stream_discovery_matches_batch_enqueue(spark):
    src = data_dir("sf0.01")
    streamed = {(r["web_source"], r["vacancy_web_id"]) for r in jobs.stream_discovery(spark, src).collect()}
    batch = {(r["web_source"], r["vacancy_web_id"]) for r in jobs.queue_enqueue(spark, src, publish=False).collect()}
    assert streamed == batch


def test_store_publishes_together_and_skips_published_batches(spark):
    store = CatalogStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-test-"), "s"))
    a = spark.createDataFrame([(1, "x")], "id long, title string")
    assert store.publish({"employers": a}, "b1") == 1
    assert store.publish({"employers": a.union(a)}, "b1") is None
    b = spark.createDataFrame([(2, "y")], "id long, title string")
    assert store.publish({"employers": b}, "b2") == 2
    assert [tuple(r) for r in store.read("employers").collect()] == [(2, "y")]
    assert store.read("employers").schema["id"].dataType.simpleString() == "bigint"
