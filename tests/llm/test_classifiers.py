import random

import numpy as np
from pyspark.sql import functions as F

from harvestry.llm import language_id, quality
from harvestry.llm.language_id import identify_languages, language_dictionaries

# Two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ver", "ein", "öt"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_are_told_apart(documents):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, 40), lang, "s", 0) for i, lang in enumerate(["aa", "bb", "aa"] * 60)]
    rows += [(900, None, "aa", None, None), (901, prose(rng, "aa", 9), None, None, None)]
    known = language_dictionaries(documents(rows), size=4000)
    assert list(known) == ["aa", "bb"]
    tests = [(i, prose(rng, lang, 30).upper(), lang, None, None) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(1000, None), (1001, ""), (1002, " 12 !? "), (1003, "lomi " * 30_000)]
    found = {r.doc_id: r for r in identify_languages(documents(tests + odd), known).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, *_ in tests) >= 78
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(documents(odd), {}).collect()} == {"und"}
    assert language_dictionaries(documents([])) == {}


def test_copies_of_a_text_count_once_in_a_dictionary(documents):
    rng = random.Random(6)
    rows = [(i, prose(rng, lang, 600), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 40)]
    once = language_dictionaries(documents(rows), size=16_000)
    assert all(once.values()) and language_dictionaries(documents(rows + rows[::2] * 30 + rows[1:9:2] * 50), size=16_000) == once


def test_a_language_with_millions_of_texts_gets_a_dictionary(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_CHARACTERS", 16)
    letters = F.translate(F.lpad(F.col("id").cast("string"), 16, "0"), "0123456789", "abcdefghij")
    rows = spark.range(2_200_000).select(letters.alias("text"), F.lit("aa").alias("lang"))
    assert len(language_dictionaries(rows, size=16)["aa"]) == 16


def test_quality_is_learned_from_labels_of_whole_documents(documents, spark):
    rng = random.Random(4)
    good = lambda n: prose(rng, "aa", n)
    noisy = lambda n: " ".join(w + "***" for w in prose(rng, "aa", n).split())
    rows, labels = [], []
    for i in range(300):
        bad = i % 3 == 0
        rows.append((i, good(70) + "\n" + (noisy if bad else good)(130)))
        labels.append((i, int(not bad)))
    odd = [(1000, None), (1001, ""), (None, good(50)), (1003, good(20_000))]
    table = spark.createDataFrame([*labels, (None, 1), (5, None), (3, 0)], "doc_id long, quality int")
    docs = documents(rows + odd).withColumnRenamed("n_chars", "label")
    model = quality.train_quality(docs, table.where("doc_id % 2 = 0 OR doc_id IS NULL"))
    found = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == label for i, label in labels if i % 2]) > 0.95
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == len(rows) + 4
    untrained = quality.train_quality(docs, table.where(F.lit(False)))
    assert {r.quality_score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_gradients_match_differences():
    rng = np.random.default_rng(5)
    x, row = rng.normal(size=(12, quality.FEATURES)), np.sort(np.arange(12) % 4)
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    model = quality.fit(row, x, labels)

    def loss():
        p = model.forward(row, x, 4)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(row, x, labels).items():
        weight = np.atleast_1d(model.weights[name])
        at = tuple(0 for _ in weight.shape)
        before, values = model.weights[name], []
        for step in (1e-5, -1e-5):
            changed = weight.astype(float).copy()
            changed[at] += step
            model.weights[name] = changed.reshape(np.shape(before))
            values.append(loss())
        model.weights[name] = before
        assert abs((values[0] - values[1]) / 2e-5 - np.atleast_1d(gradient)[at]) < 1e-5
