"""Catalog, freshness, search and listing operators on small tables built here."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry import schemas
from harvestry.operators import catalog as cat
from harvestry.operators import freshness, search
from harvestry.operators.ids import assign_ids
from harvestry.sources import listings

AS_OF = dt.datetime(2027, 1, 1)
EPOCH = dt.datetime(1970, 1, 1)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_dimension_upsert_names(spark):
    table = empty(spark, schemas.EMPLOYERS)
    names = spark.createDataFrame([("a",), (None,), ("a",), ("A",), ("a ",)], "employer string")
    new_rows, new_table = cat.upsert_dimension(table, "title", names)
    assert sorted(tuple(r) for r in new_rows.collect()) == [(1, "A"), (2, "a"), (3, "a ")]
    again, _ = cat.upsert_dimension(new_table, "title", names)
    assert again.count() == 0


def test_dimension_upsert_keeps_existing_ids(spark):
    table = spark.createDataFrame([(7, "b"), (3, "z")], schemas.EMPLOYERS)
    names = spark.createDataFrame([("z",), ("c",), ("a",)], "employer string")
    new_rows, new_table = cat.upsert_dimension(table, "title", names)
    assert sorted(tuple(r) for r in new_table.collect()) == [(3, "z"), (7, "b"), (8, "a"), (9, "c")]


def test_assign_ids_numbers_rows_in_order_over_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k")).repartition(7)
    out = assign_ids(df, ["k"], 100).collect()
    got = sorted((r["k"], r["id"]) for r in out)
    want = sorted(zip(sorted(r["k"] for r in out), range(101, 5101)))
    assert sorted(got, key=lambda x: x[1]) == sorted(want, key=lambda x: x[1])


def test_queue_enqueue_rules(spark):
    vac = spark.createDataFrame([(1, "100", 1)], "id long, vacancy_web_id string, web_source long")
    queue = spark.createDataFrame([(5, "200", 1, EPOCH)], schemas.UNSCANNED_VACANCIES)
    listed = spark.createDataFrame([(1, "100"), (1, "200"), (2, "100"), (2, "100"), (1, "300")],
                                   "web_source long, vacancy_web_id string")
    new = cat.queue_enqueue(listed, vac, queue)
    assert sorted(tuple(r) for r in new.collect()) == [(6, 1, "300", EPOCH), (7, 2, "100", EPOCH)]
    grown = queue.unionByName(new.select(*queue.columns))
    assert cat.queue_enqueue(listed, vac, grown).count() == 0


def _posting(spark, rows):
    cols = [c for c in schemas.POSTING_COLUMNS] + ["landed_at", "web_source"]
    base = dict(website="w", fetched_at=AS_OF, title="t", employer="e", salary_min=1.0, salary_max=2.0,
                hourly_rate=None, remote=False, published=AS_OF, expires=AS_OF, country_code="LV", city_name=None,
                description="d", summarized_description=None, landed_at=AS_OF, web_source=1)
    data = [tuple({**base, **r}[c] for c in cols) for r in rows]
    schema = T.StructType(list(schemas.POSTING.fields) + [T.StructField("landed_at", schemas.TS),
                                                           T.StructField("web_source", schemas.L)])
    return spark.createDataFrame(data, schema)


def _empty_catalog(spark):
    return cat.Catalog(**{n: empty(spark, s) for n, s in schemas.CATALOG_TABLES.items()})


def test_vacancy_insert_first_arrival_wins_and_is_idempotent(spark):
    batch = _posting(spark, [
        dict(fetch_id=2, web_id="9", title="second", landed_at=AS_OF + dt.timedelta(hours=1)),
        dict(fetch_id=1, web_id="9", title="first", landed_at=AS_OF),
        dict(fetch_id=3, web_id="8", title="other", employer=None),
    ])
    inserted, catalog = cat.vacancy_insert(_empty_catalog(spark), batch, AS_OF)
    rows = {r["vacancy_web_id"]: r for r in inserted.collect()}
    assert rows["9"]["title"] == "first" and rows["8"]["employer"] is None
    assert [rows["8"]["id"], rows["9"]["id"]] == [1, 2]
    assert rows["9"]["last_checked"] == AS_OF
    again, _ = cat.vacancy_insert(catalog, batch, AS_OF)
    assert again.count() == 0


def test_vacancy_update_overwrites_with_nulls_and_ignores_unknown(spark):
    batch = _posting(spark, [dict(fetch_id=1, web_id="9", title="old", fetched_at=AS_OF - dt.timedelta(days=9))])
    _, catalog = cat.vacancy_insert(_empty_catalog(spark), batch, AS_OF - dt.timedelta(days=9))
    newer = _posting(spark, [
        dict(fetch_id=2, web_id="9", title=None, fetched_at=AS_OF),
        dict(fetch_id=3, web_id="404", title="nobody", fetched_at=AS_OF),
    ])
    updates, catalog = cat.vacancy_update(catalog, newer, AS_OF + dt.timedelta(hours=1))
    rows = catalog.vacancies.collect()
    assert len(rows) == 1 and rows[0]["title"] is None and rows[0]["fetched_at"] == AS_OF
    assert rows[0]["last_checked"] == AS_OF + dt.timedelta(hours=1)
    older = _posting(spark, [dict(fetch_id=4, web_id="9", title="stale", fetched_at=AS_OF - dt.timedelta(days=1))])
    none, _ = cat.vacancy_update(catalog, older, AS_OF)
    assert none.count() == 0


def test_sources_stale_bounds(spark):
    rows = [
        (1, "idle-3d", False, AS_OF - dt.timedelta(days=3), 259200, 7200),
        (2, "busy-1h59", True, AS_OF - dt.timedelta(hours=1, minutes=59), 259200, 7200),
        (3, "busy-2h", True, AS_OF - dt.timedelta(hours=2), 259200, 7200),
        (4, "nulls", None, None, None, None),
    ]
    out = {r["website"]: r["stale"] for r in freshness.sources_stale(spark.createDataFrame(rows, schemas.SOURCES),
                                                                        AS_OF).collect()}
    assert out == {"idle-3d": True, "busy-1h59": False, "busy-2h": True, "nulls": False}


def test_queue_claim_twenty_five_rows_three_times(spark):
    queue = spark.createDataFrame([(i, str(i), 1, EPOCH) for i in range(1, 26)], schemas.UNSCANNED_VACANCIES)
    sizes = []
    for _ in range(3):
        claimed, queue = freshness.queue_claim(queue, AS_OF, 20)
        sizes.append(claimed.count())
        queue = spark.createDataFrame(queue.collect(), schemas.UNSCANNED_VACANCIES)
    assert sizes == [20, 5, 0]


def test_refresh_claim_expiry_grace(spark):
    due = AS_OF - dt.timedelta(days=6)
    rows = [
        (1, "a", 1, AS_OF - dt.timedelta(hours=24), due),
        (2, "b", 1, AS_OF - dt.timedelta(hours=24, seconds=1), due),
        (3, "c", 1, None, due),
        (4, "d", 1, None, None),
    ]
    vac = spark.createDataFrame(rows, "id long, vacancy_web_id string, web_source long, expires timestamp_ntz, "
                                      "last_checked timestamp_ntz")
    claimed, leased = freshness.refresh_claim(vac, AS_OF, None)
    assert sorted(r["vacancy_id"] for r in claimed.collect()) == [1, 3]
    stamps = {r["id"]: r["last_checked"] for r in leased.collect()}
    assert stamps[1] == AS_OF - dt.timedelta(hours=118) and stamps[2] == due


def test_search_time_window_and_band(spark):
    rows = [
        (1, AS_OF, AS_OF - dt.timedelta(days=1), 500.0, 1500.0),
        (2, None, AS_OF - dt.timedelta(days=1), 1500.0, 2500.0),
        (3, AS_OF + dt.timedelta(days=1), AS_OF - dt.timedelta(days=1), None, 9000.0),
    ]
    vac = spark.createDataFrame(rows, "id long, expires timestamp_ntz, published timestamp_ntz, salary_min double, "
                                      "salary_max double")
    window = vac.where(search.time_window_predicate(True, 30, AS_OF))
    assert sorted(r["id"] for r in window.collect()) == [1, 3]
    live = vac.where(search.time_window_predicate(False, search.OMITTED, AS_OF))
    assert [r["id"] for r in live.collect()] == [3]
    band = vac.where(search.salary_flags_predicate(1000, 2000))
    assert sorted(r["id"] for r in band.collect()) == [1, 3]


def test_relevance_examples(spark):
    def summary(general, skills):
        return (["lv"], skills, 0.0, [], [], [], general)

    rows = [(1, summary(["Developer"], [])), (2, summary([], ["React"])), (3, summary(["Developer"], ["React"])),
            (4, None)]
    vac = spark.createDataFrame(rows, T.StructType([schemas.VACANCIES["id"],
                                                    schemas.VACANCIES["summarized_description"]]))
    vac = vac.withColumn("web_source", F.lit(1)).withColumn("vacancy_web_id", F.col("id").cast("string"))
    assert [r["id"] for r in search.relevance_filter(vac).collect()] == [3]
    deleted, kept = search.relevance_prune(vac)
    assert sorted(r["id"] for r in deleted.collect()) == [1, 2, 4] and kept.count() == 1


def _payload(fetch_id, website, kind, body, scan_id=None, offset=None, status=200, web_id=None):
    return (fetch_id, website, kind, web_id, scan_id, offset, AS_OF, AS_OF, status, body)


def test_listing_paged_scan_stops_at_first_short_page(spark):
    def page(start, n):
        return json.dumps([{"id": start + i} for i in range(n)])

    rows = [
        _payload(1, "vakances-beta.example", "listing", page(0, 100), 7, 0),
        _payload(2, "vakances-beta.example", "listing", page(100, 100), 7, 100),
        _payload(3, "vakances-beta.example", "listing", page(200, 7), 7, 200),
        _payload(4, "vakances-beta.example", "listing", page(300, 100), 7, 300),
        _payload(4, "vakances-beta.example", "listing", page(300, 100), 7, 300),
        # Made-up scan with a failed page before its end: not good.
        _payload(5, "vakances-beta.example", "listing", page(0, 100), 8, 0),
        _payload(6, "vakances-beta.example", "listing", "Bad Gateway", 8, 100, status=502),
        _payload(7, "vakances-beta.example", "listing", page(0, 3), 8, 200),
    ]
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    out = listings.listing_paged_scan(payloads).collect()
    assert len(out) == 207 and {r["scan_id"] for r in out} == {7}
    assert {r["web_id"] for r in out} == {str(i) for i in range(207)}


def test_listing_category_scan_ids_as_integers(spark):
    # Made-up listing bodies: one well formed, one truncated.
    body = json.dumps({"vacancies": [{"id": 5, "categories": [10, 3]}, {"id": "007", "categories": [10]},
                                     {"id": 9, "categories": []}, {"id": 11}, {"id": 5, "categories": [10]}]})
    payloads = spark.createDataFrame([_payload(1, "jobs-alpha.example", "listing", body, 1, 0),
                                      _payload(2, "jobs-alpha.example", "listing", "{truncated", 2, 0)],
                                     schemas.PAYLOADS)
    assert sorted(r["web_id"] for r in listings.listing_category_scan(payloads).collect()) == ["5", "7"]


def test_page_build_id_markers(spark):
    # Made-up search-page markup.
    html = ('<script src="/_next/static/chunks/main-1.js"></script>'
            '<script src="/_next/static/abc/_buildManifest.js"></script>')
    rows = [_payload(1, "jobs-alpha.example", "page", html), _payload(2, "jobs-alpha.example", "page", "<html/>"),
            _payload(3, "jobs-alpha.example", "page", html, status=503)]
    out = {r["fetch_id"]: r["build_token"] for r in listings.page_build_id(
        spark.createDataFrame(rows, schemas.PAYLOADS)).collect()}
    assert out == {1: "abc", 2: None, 3: None}


def _materialized(catalog):
    """The catalog with every table copied into a local DataFrame (fixed for the next run)."""
    return cat.Catalog(**{n: df.sparkSession.createDataFrame(df.collect(), df.schema)
                          for n, df in catalog.as_dict().items()})


def test_discovery_cycle_twice_adds_nothing(spark):
    from harvestry.plans import cycles, jobs
    from tests.conftest import data_dir

    t = jobs._t(spark, data_dir("sf0.01"))
    first = cycles.discovery_cycle(jobs._catalog(t), t.payloads, AS_OF)
    assert first.rows.count() > 0
    again = cycles.discovery_cycle(_materialized(first.catalog), t.payloads, AS_OF)
    assert again.rows.count() == 0


def test_ingest_cycle_twice_claims_nothing(spark):
    from harvestry.plans import cycles, jobs
    from tests.conftest import data_dir

    t = jobs._t(spark, data_dir("sf0.01"))
    tax = jobs._taxonomy(t, 1)
    first = cycles.ingest_cycle(jobs._catalog(t), t.payloads, t.attachments, t.ocr_text, tax, AS_OF)
    outcomes = {r["outcome"] for r in first.rows.collect()}
    assert "inserted" in outcomes
    again = cycles.ingest_cycle(_materialized(first.catalog), t.payloads, t.attachments, t.ocr_text, tax, AS_OF)
    assert again.rows.count() == 0


def test_tagging_plans_agree_on_repeated_labels(spark):
    from harvestry.functions.tagging import TAG_FIELDS, Taxonomy, add_tags

    rows = spark.createDataFrame(
        [("general", "Dev", 0, 0, "dev"), ("general", "Ops", 1, 0, "ops"), ("general", "Dev", 2, 0, "coder")],
        "category string, label string, label_pos int, pattern_pos int, pattern string")
    texts = spark.createDataFrame([(1, " a coder and dev ops "), (2, " none "), (3, " ops coder ")], "id long, t string")
    plans = [sorted(tuple(map(str, r)) for r in add_tags(texts, "t", Taxonomy(rows), ["id"], plan=p).select(
        "id", *TAG_FIELDS).collect()) for p in ("expression", "join")]
    assert plans[0] == plans[1]
    assert "['Dev', 'Ops']" in plans[0][0]


def test_listing_ids_keep_all_digits(spark):
    ids = ["7", "007", "+7", "-7", "7.0", "7.5", "x", "", "-0", "1" * 50, "0.00000001", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "i int, v string")
    found = [r[0] for r in df.orderBy("i").select(listings.integer_text(F.col("v"))).collect()]
    assert found == ["7", "7", "7", "-7", "7", None, None, None, "0", "1" * 50, None, None]


def test_only_whole_json_values_are_accepted(spark):
    from harvestry.functions.json_text import is_json

    # Damaged bodies, made up for this test.
    bodies = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1,"a":2}': True, '{"a":"}{"}': True, '{"a":1} x': False, '{"a":1}}': False,
              '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "{'a':1}": False, '{"a":"x\ty"}': False, '{"a":': False,
              "[1]": False, "5": False, "": False, None: False}
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r[0] for r in df.select(is_json("b", "{")).collect()] == list(bodies.values())


def test_search_arguments_given_omitted_and_null(spark, tmp_path):
    from harvestry.plans import jobs

    rows = [(1, 1, 1, 1), (2, 2, None, 1), (3, None, 2, None), (4, 9, 9, 9)]
    table = spark.createDataFrame(rows, "id long, employer long, country long, city long")
    for field in schemas.VACANCIES.fields:
        if field.name not in table.columns:
            table = table.withColumn(field.name, F.lit(None).cast(field.dataType))
    table.write.parquet(str(tmp_path / "vacancies.parquet"))
    find = lambda **args: sorted(r.id for r in jobs.search_dimension_sets(spark, str(tmp_path), **args).collect())
    assert find(employers=[1, 1]) == [1, 3]
    assert find(employers=[]) == [1, 2, 3, 4]
    assert find(employers=None) == [3]
    assert find(employers=[None]) == [3]
    assert find(countries=None, cities=[1]) == [2]
    assert find() == [1, 2]
    salary = lambda **args: jobs.search_salary_flags(spark, str(tmp_path), **args).count()
    assert salary(remote_job=None) == 4


def test_constraint_check_finds_seeded_violations(spark):
    key = dict(last_checked=AS_OF, fetched_at=AS_OF, title="t")
    full = lambda **c: tuple(({**key, **c}).get(f.name) for f in schemas.VACANCIES.fields)
    good = cat.Catalog(
        sources=spark.createDataFrame([(1, "a.example", False, AS_OF, 1, 1)], schemas.SOURCES),
        employers=spark.createDataFrame([(1, "e")], schemas.EMPLOYERS), cities=spark.createDataFrame([(1, "c")], schemas.CITIES),
        countries=spark.createDataFrame([(1, "lv")], schemas.COUNTRIES), unscanned_vacancies=empty(spark, schemas.UNSCANNED_VACANCIES),
        vacancies=spark.createDataFrame([full(id=1, vacancy_web_id="1", web_source=1, employer=1)], schemas.VACANCIES))
    clean = cat.catalog_constraint_check(good).count()
    bad = good.with_(vacancies=good.vacancies.unionByName(spark.createDataFrame(
        [full(id=2, vacancy_web_id="1", web_source=1, employer=1), full(id=3, vacancy_web_id="3", web_source=1, employer=77)],
        schemas.VACANCIES)))
    assert cat.catalog_constraint_check(bad).count() >= clean + 2
