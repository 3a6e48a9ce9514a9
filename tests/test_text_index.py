"""Ranked text search against scores worked out in plain Python, and the keeping of its index."""

import datetime as dt
import math
import unicodedata
from collections import Counter

import duckdb
import pytest

from harvestry.plans import jobs
from harvestry.sources.store import CatalogStore
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import clean


def words(text):
    return unicodedata.normalize("NFC", clean(text)).lower().split(" ")


def ranked(root, phrases, k, as_of=dt.datetime(2027, 1, 1)):
    texts = {i: (Counter(w for w in words(f"{title or ''} {text or ''}") if w), expires) for i, title, text, expires in duckdb.sql(
        f"SELECT id, title, description, expires FROM read_parquet('{root}/vacancies.parquet')").fetchall()}
    mean = sum(c.total() for c, _e in texts.values()) / len(texts)
    holders = Counter(w for c, _e in texts.values() for w in c)
    for phrase in phrases:
        scores = []
        for i, (c, expires) in texts.items():
            score = sum(math.log(1 + (len(texts) - holders[w] + .5) / (holders[w] + .5)) * 2.2 * c[w]
                        / (c[w] + 1.2 * (.25 + .75 * c.total() / mean)) for w in set(words(phrase)) if c[w])
            if score > 0 and expires and expires > as_of:
                scores.append((-round(score, 9), i))
        yield from ((phrase, n, i, pytest.approx(-s)) for n, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_plain_python(spark, folder):
    root = data_dir(folder)
    phrases = [*jobs.PHRASES, "un", unicodedata.normalize("NFD", "IZSTRĀDĀTĀJS, python python"), "", "zzzz"]
    got = sorted(tuple(r) for r in jobs.text_search(spark, root, phrases).collect())
    assert got == sorted(ranked(root, phrases, 20), key=lambda r: r[:2]) and got


def test_index_is_kept_until_postings_change(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path)
    first = jobs.text_search(spark, root, ["un"], store_root=store).collect()
    versions = len(CatalogStore(spark, store).markers())
    assert jobs.text_search(spark, root, ["un"], store_root=store).collect() == first
    assert len(CatalogStore(spark, store).markers()) == versions
    jobs.vacancy_delete(spark, root, ids=[first[0].id], store_root=store)
    assert first[0].id not in {r.id for r in jobs.text_search(spark, root, ["un"], store_root=store).collect()}
    assert len(CatalogStore(spark, store).markers()) == versions + 3
