import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(documents, spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice(["ka", "lo", "mi", "tu"]) for _ in range(4)) for _ in range(n)) + "."
    rows = [(i, prose(80) if i % 4 else " ".join(w + "###" for w in prose(80).split()), "aa", f"s{i % 3}", 0) for i in range(120)]
    rows += [(200, rows[1][1], "aa", "s1", 0), (201, None, None, None, None), (202, "", "aa", "s1", 0), (1, rows[1][1], "aa", "s1", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = documents(rows), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != "tokens":
            assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = [r.doc_id for r in docs.collect()]
    clean = {i for i in range(120) if i % 4}
    assert clean <= set(kept["quality"]) and not set(kept["quality"]) & {i for i in range(120) if i % 4 == 0}
    assert sorted(i for i in kept["near_duplicates"] if i < 200) == sorted(clean) and 200 not in kept["near_duplicates"]
    assert sorted(kept["repeated_passages"]) == sorted(kept["near_duplicates"])
    assert set(kept["tokens"]) == set(kept["source_mix"]) <= set(kept["repeated_passages"])
