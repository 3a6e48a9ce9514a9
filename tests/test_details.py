"""Raw detail fields, redelivered copies, and where the bodies of landed responses travel."""

import datetime as dt
import json
import os

import duckdb
import pytest

from harvestry import schemas
from harvestry.plans import jobs
from harvestry.sources.payloads import dedup_redeliveries
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import A, B
from tests.test_plans import plan_text

WHEN = dt.datetime(2026, 12, 1)


def leaf(value):
    return ("true" if value else "false") if isinstance(value, bool) else value


def no_number(name):
    raise ValueError(name)


def details_of(root, website):
    """fetch_id, web_id and the body of every successful detail; numbers stay as they are written."""
    files = f"{root}/payloads.parquet" + ("/*.parquet" if os.path.isdir(f"{root}/payloads.parquet") else "")
    for fetch_id, web_id, body in duckdb.sql(
            f"SELECT DISTINCT fetch_id, web_id, body FROM read_parquet('{files}') WHERE kind = 'detail' "
            f"AND status < 400 AND website = '{website}'").fetchall():
        try:
            doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=no_number)
        except ValueError:
            doc = None
        yield fetch_id, web_id, doc if isinstance(doc, dict) else None


def nested_by_python(root):
    for fetch_id, web_id, doc in details_of(root, A):
        adverts = ((doc or {}).get("pageProps") or {}).get("vacancy") or {}
        if web_id not in adverts:
            yield (fetch_id, web_id, False, *[None] * 11)
            continue
        a = adverts[web_id] or {}
        settings, high = a.get("settings") or {}, a.get("highlights") or {}
        place, file = high.get("location") or {}, ((a.get("details") or {}).get("fileDetails") or {})
        yield (fetch_id, web_id, True, *map(leaf, (
            a.get("position"), a.get("employerName"), settings.get("dateStart"), settings.get("dateTo"),
            high.get("salaryFrom"), high.get("salaryTo"), high.get("ratePer"), place.get("countryId"),
            place.get("townId"), file.get("fileId"))), "nativeTranslation" in a)


def flat_by_python(root):
    for fetch_id, web_id, doc in details_of(root, B):
        d = doc or {}
        yield (fetch_id, web_id, doc is not None, *[leaf(d.get(c)) for c in (
            "profesija", "uznemums", "papildus_prasibas", "adrese", "alga_no_lidz", "publicesanas_datums", "aktuala_lidz")],
            *[len(d[c]) if isinstance(d.get(c), list) else None for c in ("datorprasmes", "esco_prasmes", "valodu_zinasanas")])


def payloads(spark, path, bodies, files=1):
    """Made-up detail responses, every third one redelivered."""
    rows = [(i, site, "detail", web_id, None, None, WHEN, WHEN, 200, body) for i, (site, web_id, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows + rows[::3], schemas.PAYLOADS)
    df.repartition(files).write.parquet(f"{path}/payloads.parquet")


def made_up_bodies():
    advert = ('{"pageProps": {"vacancy": {"7": {"position": "C: 12.50, \\"d\\"", "nativeTranslation": %s, "highlights": '
              '{"salaryFrom": %s, "salaryTo": %s, "location": {"countryId": 1, "townId": -0.0}}}}}}%s')
    flat = '{"profesija": "x", "alga_no_lidz": %s, "datorprasmes": [{"nosaukums": 1.50}, {}], "uznemums": [1.0]}%s'
    numbers = ["1200.50", "1e3", "-1.50E+02", "0.10", "12345678901234567890.10", "7", "007", "1.", "NaN", '"1.50"', "null"]
    yield from ((A, "7", advert % ("null", n, n, "")) for n in numbers)
    yield from ((B, "8", flat.replace(', "uznemums": [1.0]', "") % (n, "")) for n in numbers)
    yield A, "7", advert % ('{"content": 1.5}', "1.0", "2.0", " 3")
    yield A, "9", advert % ("null", "1.0", "2.0", "")
    yield from ((site, None, body) for site in (A, B) for body in ("", "null", "[]", "5", "{}", "{},{}", "{'a': 1}", '{"a":1} {"a":2}'))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_raw_fields_match_row_at_a_time_reading(spark, tmp_path, folder):
    if folder is None:
        payloads(spark, tmp_path, made_up_bodies())
    root = data_dir(folder) if folder else str(tmp_path)
    assert sorted(map(tuple, jobs.detail_scan_nested(spark, root).collect())) == sorted(nested_by_python(root))
    assert sorted(map(tuple, jobs.detail_scan_flat(spark, root).collect())) == sorted(flat_by_python(root))


def test_long_strings_with_many_escapes_are_read(spark, tmp_path):
    title = 'a\n"1.5,' * 300_000
    payloads(spark, tmp_path, [(B, "1", json.dumps({"profesija": title, "alga_no_lidz": 1.25}))])
    row = jobs.detail_scan_flat(spark, str(tmp_path)).first()
    assert (row.profesija, row.alga_no_lidz) == (title, "1.25")


def test_bodies_are_not_shuffled(spark, tmp_path):
    payloads(spark, tmp_path, made_up_bodies(), files=8)
    plan = plan_text(jobs.detail_scan_flat(spark, str(tmp_path)))
    assert "Exchange" in plan and "body" in plan
    for step in plan.split("\n\n"):
        assert not ("Exchange" in step.split("\n")[0] and "body" in step), step


def test_copies_are_dropped_with_and_without_files(spark, tmp_path):
    payloads(spark, tmp_path, [(A, str(i), "{}") for i in range(50)], files=5)
    read = spark.read.schema(schemas.PAYLOADS).parquet(f"{tmp_path}/payloads.parquet")
    for df in (read, spark.createDataFrame(read.collect(), read.schema), read.limit(0)):
        kept = dedup_redeliveries(df)
        assert kept.columns == df.columns and kept.count() == df.select("fetch_id").distinct().count()
