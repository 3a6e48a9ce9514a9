import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestry.llm import markov


@pytest.mark.parametrize("segment", [256, 3, 2, 1])
def test_recursions_equal_sums_over_all_paths(monkeypatch, segment):
    monkeypatch.setattr(markov, "SEGMENT", segment)
    rng = np.random.default_rng(7)
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = markov.MarkovModel(norm(rng.random(2)), norm(rng.random((2, 2))), norm(rng.random((2, 5))))
    classes, lengths = np.array([0, 3, 1, 4, 2, 2]), np.array([4, 2])
    starts, moves = np.zeros(2), np.zeros((2, 2))
    for text, found in zip((classes[:4], classes[4:]), markov.text_probabilities(model, classes, lengths)):
        total, first, steps = 0, np.zeros(2), np.zeros((2, 2))
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:])]) * np.prod(
                [model.emit[s, c] for s, c in zip(path, text)])
            total += p
            first[path[0]] += p
            for a, b in zip(path, path[1:]):
                steps[a, b] += p
        assert abs(10 ** found - total) < 1e-12
        starts, moves = starts + first / total, moves + steps / total
    counts = markov.expected_counts(model, classes, lengths)
    assert np.allclose(counts[0], starts) and np.allclose(counts[1], moves) and abs(counts[2].sum() - 6) < 1e-9


def test_long_texts_count_alike_in_segments_of_any_size(monkeypatch):
    rng = np.random.default_rng(9)
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = markov.MarkovModel(norm(rng.random(3)), norm(rng.random((3, 3))), norm(rng.random((3, 50))))
    lengths = np.array([1, 700, 40, 256, 257, 1500])
    classes = rng.integers(0, 50, lengths.sum())
    found = markov.expected_counts(model, classes, lengths)
    monkeypatch.setattr(markov, "SEGMENT", 2000)
    assert all(np.allclose(a, b) for a, b in zip(found, markov.expected_counts(model, classes, lengths), strict=True))


def test_token_numbers_take_little_space():
    rng = np.random.default_rng(4)
    numbers = np.minimum(rng.zipf(1.3, 200_000), 150_000) - 1
    data = markov.packed(numbers)
    assert (markov.unpacked(data) == numbers).all() and len(data) < 1.5 * len(numbers)
    assert len(markov.unpacked(markov.packed(numbers[:0]))) == 0


def test_blocks_number_words_by_frequency(documents):
    block = markov._blocks(documents([(1, "b a c a a b")]).selectExpr("doc_id", "text", "true AS trains")).first()
    assert block.counts == [3, 2, 1, 1] and list(markov.unpacked(block.tokens)[[0, 1, 3, 4, 5]]) == [1, 0, 0, 0, 1]


def test_scores_beat_word_shares_on_unseen_texts(documents):
    rng = random.Random(8)
    word = {lang: [f"{''.join(rng.choice('abcdefg') for _ in range(3))}{end}" for _ in range(40)] for lang, end in (("x", "ing"), ("y", "eau"))}
    rows = [(i, " ".join(rng.choice(word["xy"[i % 2]]) for _ in range(60))) for i in range(300)]
    texts_upper = rows[1][1].upper()
    rows += [(500, None), (501, ""), (502, "Never seen"), (503, texts_upper), (None, "a b"), (0, rows[0][1])]
    found = markov.score_texts(documents(rows), F.col("doc_id") % 5 > 0).collect()
    train = Counter(w for i, t in rows if i is not None and i % 5 for w in [*(t or "").lower().split(), None])
    size, kinds = sum(train.values()), len(train)
    texts = dict(rows)
    for r in found:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(train[t] > 0 for t in tokens), size)
        assert abs(r.base_score - sum(math.log10((train[t] + 0.1) / (size + 0.1 * (kinds + 1))) for t in tokens)) < 1e-6
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) and len(found) == len(rows)
    assert markov.score_texts(documents([]), F.lit(True)).collect() == []
