import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from harvestry.llm.filter_audit import filter_interactions


def failed_filters(rows):
    first = {}
    for doc_id, text, _source in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, _source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and doc_id > first[text]}.items() if fails)


def audit_by_python(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    parts = defaultdict(list)
    for (doc_id, _text, source), fails in zip(rows, failed_filters(rows)):
        parts[source or ""].append((doc_id, fails))
    for part, docs in parts.items():
        found, shapley = [], defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                removed, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shapley[f] += len(removed)
                fails = [d for d in docs if f in d[1]]
                found.append((f, (part, order, step, len(left), len(removed), len(fails) - len(removed), sum(d[1] == f for d in fails),
                                  sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed))))
        yield from ((*row, shapley[f]) for f, row in found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words[:rng.choice([40, 300])], k=rng.choice([50, 199, 200, 400]))) for _ in range(60)]
    texts = [t + rng.choice(["", "", " #", " A" * 40, " \n\x0b end\t "]) for t in texts] + [None, "", " \n", "AB", "É|"]
    rows = [(i, rng.choice(texts), rng.choice(["a", "a", "b", "", None])) for i in range(300)]
    return rows + [(None, texts[0], "a"), (None, None, None), rows[5], rows[5], (rows[7][0], "reused id", "b")]


def test_equals_brute_force(documents, spark, rows):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 300, 3)] + [(4, None, 1), (4, 1, None), (None, 1, 1), (999, 1, 1)]
    docs = documents([(i, text, "xx", source, 0) for i, text, source in rows])
    found = [tuple(r) for r in filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()]
    want = set(audit_by_python(rows, labels))
    assert len(found) == len(want) == 3 * 600 and set(found) == want


def test_empty_tables(documents, spark, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(documents([]), labels).collect() == []
    unlabelled = filter_interactions(documents([(1, "x", None, None, 0)]), labels)
    assert unlabelled.where("good_lost + toxic_lost > 0").count() == 0 and unlabelled.count() == 600
