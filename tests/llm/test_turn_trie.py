import hashlib
import random

import numpy as np
import pytest

from harvestry.llm import turn_trie

TURNS = "conv_id long, turn long, role string, text string"


def trie_by_python(rows, ids=None):
    paths = {i: [] for i in (ids if ids is not None else [r[0] for r in rows]) if i is not None}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id in paths:
            paths[conv_id].append((role or "", text or ""))
    nodes = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(tuple(path[:depth]), []).append(conv_id)
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        parents = {n[:-1] for n in nodes if n}
        ends = ",".join(str(i) for i in sorted(i for i in members if len(paths[i]) == len(node)))
        yield (min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
               sum(n[:-1] == node for n in nodes if n), sum(n not in parents for n in below),
               sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())


def made_up_turns(rng, conversations, words=3, longest=6):
    """Invented chat turns that often begin alike."""
    for conv_id in rng.sample(range(-50, 5 * conversations), conversations):
        for turn in range(rng.randrange(longest)):
            yield conv_id, turn or None, rng.choice(["user", None, ""][:1 + (turn > 2)]), "ā" * rng.choice([0, 1, 1, 2, words])


@pytest.mark.parametrize("size", [2, 5, 1000])
def test_equals_brute_force_however_it_is_sharded(spark, monkeypatch, size):
    monkeypatch.setattr(turn_trie, "SHARD_SEQUENCES", size)
    rng = random.Random(size)
    rows = [*made_up_turns(rng, 150), *[(1000 + i, t, "user", "hot") for i in range(60) for t in range(2 + (i == 7))],
            *[(2000, t, "user", "long") for t in range(300)], (None, 1, "user", "x")]
    ids = [*range(-50, 900, 3), *range(1000, 1060), 2000, 5000]
    df = spark.createDataFrame(rows, TURNS).repartition(5)
    known = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")
    for conversations, wanted in ((None, None), (known, ids)):
        found = [tuple(r) for r in turn_trie.prefix_trie(df, conversations).collect()]
        want = list(trie_by_python(rows, wanted))
        assert len(found) == len(want) and set(found) == set(want)


def test_empty_table(spark):
    assert turn_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(5)
    paths = sorted({tuple(rng.randrange(30) for _ in range(rng.randrange(6))) for _ in range(400)})
    trie = turn_trie.packed(np.array([t for p in paths for t in p]), np.array([len(p) for p in paths]))
    prefixes, seen = {p[:i] for p in paths for i in range(len(p) + 1)}, {(): 0}
    for prefix in sorted(prefixes, key=len):
        below = trie.step(np.full(30, seen[prefix]), np.arange(30))
        assert [t for t in range(30) if below[t] >= 0] == [t for t in range(30) if (*prefix, t) in prefixes]
        seen |= {(*prefix, t): int(s) for t, s in enumerate(below) if s >= 0}
    assert len(set(seen.values())) == len(prefixes) == trie.used.sum()
