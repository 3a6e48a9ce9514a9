import random

import numpy as np
from pyspark.sql import functions as F

from harvestry.llm import mixing


def test_targets_share_the_excess():
    assert mixing.targets([100, 100], [1, 1]) == [150, 150]
    found = mixing.targets([10, 100, 100], [3, 1, 2])
    assert found[0] == 20 and abs(sum(found) - 315) < 1e-9 and all(f <= 2 * s for f, s in zip(found, [10, 100, 100]))
    assert mixing.targets([0, 0], [1, 2]) == [0, 0] and mixing.targets([], []) == []


def test_permutations_hit_every_index_once():
    for n in (1, 2, 3, 100, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_mix_meets_targets_and_repeats_itself(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 20)
    monkeypatch.setattr(mixing, "RUN_DOCUMENTS", 7)
    rng = random.Random(6)
    sources = ["a", "a", "a", "b", "é", None]
    rows = [(i, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(0, 90))), None, rng.choice(sources), 0) for i in range(80)]
    rows += [(100, None, None, "a", 0), (101, " \n", None, "b", 0), (102, "x\t" * 3000, None, "b", 0), (3, rows[3][1], None, rows[3][3], 0)]
    docs = documents(rows).withColumnRenamed("n_chars", "size")
    listed, pieces = mixing.mix_sources(docs)
    taken = pieces.groupBy("key").agg(F.sum("words").alias("taken"))
    found = listed.join(docs.select("doc_id", "source").distinct(), "doc_id").join(taken, "key", "left").fillna(0, ["taken"]).collect()
    assert len(found) == 83
    for source in set(sources):
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
        assert own[0].source_size == sum(r["size"] for r in own)
    assert all(r.taken <= 2 * r["size"] for r in found)
    again = mixing.mix_sources(docs.repartition(5))[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pieces.collect()))
    mixed = mixing.mixed_documents(docs.dropDuplicates(["doc_id"]), pieces)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mixing.mix_sources(documents([]))[1].collect() == []
