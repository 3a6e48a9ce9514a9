import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestry.llm import top_k, vector_forest

SCHEMA = "vec_id long, embedding array<float>, label int, score double"
NAN, INF = float("nan"), float("inf")


def odd_vectors(n):
    return [(9000, None, 1, 0.0), (9050, [None] * n, 1, 0.0), (9100, [NAN] * n, 1, 0.0), (9150, [INF] + [0.0] * (n - 1), 1, 0.0),
            (None, [1.0] * n, 1, 0.0), (9200, [], 1, 0.0)]


@pytest.mark.parametrize("block", [8192, 30])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 4)
    x = np.round(np.random.default_rng(9).normal(size=(120, 6)), 1).astype(np.float32)
    x[40:50] = x[3]
    rows = [(i, v.tolist(), 1, 0.0) for i, v in enumerate(x)]
    found = top_k.top_k(spark.createDataFrame(rows + odd_vectors(6), SCHEMA), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(x.astype(float) * 256)
    wanted = []
    for q in range(0, 120, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
        wanted += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == wanted
    assert top_k.top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


@pytest.mark.parametrize("copies", [10, 200])
def test_top_k_of_a_query_whose_row_is_repeated(spark, copies):
    x = np.random.default_rng(11).integers(-9, 9, (60, 6)).astype(float)
    x[0] = 20
    rows = [(i, v.tolist(), 1, 0.0) for i, v in enumerate(x)] + [(0, x[0].tolist(), 1, 0.0)] * (copies - 1)
    found = top_k.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    scores = (x * 256) @ (x[0] * 256)
    best = [i for i in np.lexsort((np.arange(60), -scores)) if i][:5]
    assert sorted(map(tuple, found)) == [(0, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    alone = spark.createDataFrame(rows[:1] * copies, SCHEMA)
    assert top_k.top_k(alone, F.lit(True)).collect() == []


@pytest.mark.parametrize("rows_a_task", [8192, 200])
def test_forest_finds_nine_tenths_of_all_links(spark, monkeypatch, rows_a_task):
    monkeypatch.setattr(vector_forest, "TASK_ROWS", rows_a_task)
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 50)
    rng = np.random.default_rng(10)
    x = rng.normal(size=(900, 32))
    for i in range(0, 900, 3):
        x[i + 1] = x[i] + rng.normal(size=32) * 0.12
    x[600:620] = x[5]
    x = x.astype(np.float32)
    label = [i // 3 % 2 for i in range(900)]
    rows = [(i, x[i].tolist(), label[i], 0.0) for i in range(900)]
    odd = odd_vectors(32) + [(9300, [0.0] * 32, 1, 0.0), (9400, x[5].tolist(), None, 0.0)]
    found = {r.vec_id: r for r in vector_forest.near_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.array(label)[:, None] == np.array(label))
    np.fill_diagonal(links, False)
    counts = np.array([found[i].n_links for i in range(900)])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.9 * links.sum() > 0
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in range(900))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (9000, 9050, 9100, 9150, 9200, 9300, 9400))
    assert vector_forest.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_dense_group_costs_no_more_than_all_its_pairs(monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 50)
    x = np.eye(1, 32) + np.random.default_rng(12).normal(size=(1000, 32)) * 0.018
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    leaves = list(vector_forest._leaves(unit, 1))
    assert sum(len(rows) ** 2 for rows in leaves) <= len(unit) ** 2
    pairs = np.concatenate([np.stack(p) for p in vector_forest._close(unit, leaves + leaves, 0.98)], axis=1)
    assert pairs.shape[1] == len(set(map(tuple, pairs.T))) > 0
