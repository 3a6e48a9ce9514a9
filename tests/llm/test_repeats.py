import random
from collections import Counter

import pytest

from harvestry.llm import repeats
from harvestry.llm.repeats import drop_repeats, repeated_spans, without_repeats

LENGTH = 400


def brute_force(texts, length=LENGTH):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def test_removal_equals_brute_force(documents):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage, other = text(700), text(450)
    texts = [None, "", "short", text(399), "z" * 3000, "ab" * 250, passage, text(300) + passage + text(200), text(50) + passage[100:600],
             passage[:399], other + text(10) + other, text(2000) + other[:430], other[20:] + text(900), text(5000)]
    texts += [texts[-1], passage[:380] + text(300)]
    docs = documents(list(enumerate(texts)))
    rows = without_repeats(repeated_spans(docs)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(brute_force(texts)))
    for r in rows:
        edges = [e for s in r.repeats for e in (s.start, s.stop)]
        assert edges == sorted(set(edges))


def test_texts_are_cut_and_other_columns_kept(documents, spark):
    passage = "é" * 300
    docs = documents([(1, "a" + passage), (2, passage + "b"), (None, None)]).withColumnRenamed("lang", "key")
    found = {r.doc_id: r.text for r in drop_repeats(docs).collect()}
    assert found == {1: "a", 2: "b", None: None}
    assert drop_repeats(docs).columns == docs.columns
    assert drop_repeats(documents([])).collect() == []


@pytest.mark.parametrize("length", [5, 20, 90, 150, 1000])
def test_other_lengths_and_a_very_common_passage(documents, monkeypatch, length):
    monkeypatch.setattr(repeats, "HOT_SHARE", 10)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, license_line = text(1200), text(160)
    texts = [text(rng.randrange(400)) + passage[rng.choice([0, 0, 0, 300]):] + text(rng.randrange(200)) for _ in range(40)]
    texts += [text(300) + license_line + text(30) for _ in range(20)] + [text(500) for _ in range(20)]
    found = without_repeats(repeated_spans(documents(list(enumerate(texts))), length)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == dict(enumerate(brute_force(texts, length)))


def test_only_passages_of_enough_words_are_cut(documents):
    rng = random.Random(4)
    prose = lambda n: "".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 6))) + " " for _ in range(n))
    short, long, few = prose(45), prose(52), prose(1) + "x" * 400 + " "
    own = [prose(40) for _ in range(16)]
    rows = [own[i] + shared + own[i + 8] for i, shared in enumerate([short, short, long, long, few, few, "", ""])]
    kept = {r.doc_id: r.text for r in drop_repeats(documents(list(enumerate(rows))), 150, 50).collect()}
    assert len(kept[2]) <= len(rows[2]) - len(long) and len(kept[3]) <= len(rows[3]) - len(long)
    assert all(kept[i] == rows[i] for i in (0, 1, 4, 5, 6, 7))


def test_texts_without_repeats_are_not_sent_to_python(documents):
    docs = documents([(1, "a" * 900), (2, "b" * 90), (3, None)])
    cut, kept = drop_repeats(docs), without_repeats(repeated_spans(docs))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "", 2: "b" * 90, 3: None}
    assert {r.doc_id: bytes(r.kept) for r in kept.collect()} == {1: b"", 2: b"b" * 90, 3: b""}
    for df in (cut, kept):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "CASE WHEN (size(" in plan[plan.index("ArrowEvalPython"):]
