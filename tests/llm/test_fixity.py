from pyspark.sql import functions as F

from harvestry.llm.fixity import damaged_records, record_digests, warc_records

DATE = "2027-01-01T00:00:00Z"


def test_audit_names_exactly_the_damaged_records(spark):
    rows = [(i, f"http://a.example/{i}", "<p>" + "x" * (i * 37 % 5000)) for i in range(300)] + [(None, None, None), (7, "http://a.example/7", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("offset", F.lit(1))
    records = warc_records(pages, DATE, archive_bytes=100_000)
    places = records.collect()
    for archive in {r.archive for r in places}:
        end = 0
        for r in sorted((r for r in places if r.archive == archive), key=lambda r: r.offset):
            assert r.offset == end and len(r.record) == r.length
            end += r.length
    left = record_digests(records)
    # Made-up damage: two records changed and one lost.
    changed = F.when(F.col("page_id").isin(11, 200), F.sha2(F.lit("x").cast("binary"), 256)).otherwise(F.col("digest"))
    right = record_digests(records.where("page_id IS NULL OR page_id <> 123").withColumn("digest", changed))
    found = damaged_records(left, right)
    named = found.join(records.select("archive", "offset", "page_id"), ["archive", "offset"]).collect()
    assert sorted((r.page_id, r.right is None) for r in named) == [(11, False), (123, True), (200, False)]
    assert damaged_records(left, left).collect() == []
    nothing = record_digests(warc_records(pages.limit(0), DATE))
    assert damaged_records(nothing, nothing).collect() == []
