"""Merging spellings of employer and city names, and groups of repeated postings, against plain Python."""

import datetime as dt
import unicodedata

import duckdb
import pytest

from harvestry import schemas
from harvestry.plans import jobs
from harvestry.sources.store import CatalogStore
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import expected


def key(name):
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).split())


def names_after_upsert(root):
    """(dimension, id, name) of stored names and those of all accepted details, numbered in the order of their text."""
    postings = expected(root).values()
    for dimension, table, column, field in (("employer", "employers", "title", "employer"), ("city", "cities", "city_name", "city_name")):
        rows = duckdb.sql(f"SELECT id, {column} FROM read_parquet('{root}/{table}.parquet')").fetchall()
        new = sorted({p[field] for p in postings if p[field] is not None} - {n for _i, n in rows}, key=lambda n: n.encode())
        top = max((i for i, _n in rows), default=0)
        yield from ((dimension, i, n) for i, n in [*rows, *enumerate(new, top + 1)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_names_match_plain_python(spark, tmp_path, folder):
    root, groups = data_dir(folder), {}
    for dimension, i, name in names_after_upsert(root):
        groups.setdefault((dimension, key(name)), []).append((i, name))
    want = {(d, i, n, *min(g)) for (d, _k), g in groups.items() for i, n in g if (i, n) != min(g)}
    merged = [tuple(r) for r in jobs.dimension_merge(spark, root, store_root=str(tmp_path)).collect()]
    assert set(merged) == want and len(merged) == len(want) and want

    store = CatalogStore(spark, str(tmp_path))
    kept_ids = {(d, i): k for d, i, _n, k, _kn in want}
    before = {r.id: r for r in store.read("vacancies", 0).collect()}
    after = {r.id: r for r in store.read("vacancies").collect()}
    assert before.keys() == after.keys()
    for i, row in before.items():
        moved = {d: kept_ids.get((d, row[d]), row[d]) for d in ("employer", "city")}
        assert after[i].asDict() == row.asDict() | moved
    for dimension, table in (("employer", "employers"), ("city", "cities")):
        assert store.read(table).count() == sum(d == dimension for d, _k in groups)
    assert jobs.dimension_merge(spark, root, store_root=str(tmp_path)).collect() == []


def posting(i, employer, city, title, source=1, published=None):
    return (i, title, employer, None, None, None, None, published, None, None, city, None, str(i), source, None, None, None)


def test_repeated_postings(spark, tmp_path):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        posting(9, 1, 1, "Grāmatvedis", 1, late), posting(4, 1, 1, "  GRĀMATVEDIS ", 2, early), posting(7, 1, 1, "grāmatvedis "),
        posting(1, 1, 2, "Grāmatvedis"), posting(2, 1, 1, "Gramatvedis"), posting(3, 1, 1, "Grāmat vedis"),
        posting(10, 2, 1, "A  B"), posting(11, 2, 1, "a\tb"), posting(12, 2, 1, "\"a b\""),
        *[posting(20 + i, e, c, t) for i, (e, c, t) in enumerate([(None, 1, "x"), (3, None, "x"), (3, 1, None), (3, 1, "  ")] * 2)],
    ]
    spark.createDataFrame(rows, schemas.VACANCIES).repartition(3).write.parquet(f"{tmp_path}/vacancies.parquet")
    got = {tuple(r) for r in [(*r[:3], tuple(r[3]), *r[4:]) for r in jobs.repeated_postings(spark, str(tmp_path)).collect()]}
    assert got == {(4, 1, 1, (4, 7, 9), 2, early), (10, 2, 1, (10, 11), 1, None)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_repeated_postings_match_plain_python(spark, folder):
    groups = {}
    for i, employer, city, title in duckdb.sql(
            f"SELECT id, employer, city, title FROM read_parquet('{data_dir(folder)}/vacancies.parquet')").fetchall():
        if employer is not None and city is not None and title is not None and key(title):
            groups.setdefault((employer, city, key(title)), []).append(i)
    got = {(r.employer, r.city, tuple(r.vacancy_ids)) for r in jobs.repeated_postings(spark, data_dir(folder)).collect()}
    assert got == {(e, c, tuple(sorted(ids))) for (e, c, _t), ids in groups.items() if len(ids) > 1}
