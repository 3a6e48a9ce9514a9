"""Skills by week and skills that the dictionary lacks, against plain Python."""

import datetime as dt
import json
import statistics

import duckdb
import pytest

from harvestry.functions.tagging import TAG_FIELDS
from harvestry.plans import jobs
from tests.conftest import data_dir
from tests.test_normalize_bruteforce import A, clean, expected, pad, tags, trim

AS_OF, WEEK = dt.datetime(2027, 1, 1), dt.timedelta(days=7)


def adverts(root):
    """(website, web_id) -> its accepted details as (fetched_at, fetch_id, posting, body), oldest first."""
    postings, found = expected(root), {}
    for fetch_id, website, web_id, at, body in duckdb.sql(
            f"SELECT DISTINCT fetch_id, website, web_id, fetched_at, body FROM read_parquet('{root}/payloads.parquet')").fetchall():
        if fetch_id in postings and web_id is not None:
            found.setdefault((website, web_id), []).append((at, fetch_id, postings[fetch_id], body))
    return {advert: sorted(rows, key=lambda r: r[:2]) for advert, rows in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_skill_trend(spark, folder):
    root, groups = data_dir(folder), {}
    for rows in adverts(root).values():
        monday = dt.datetime(2026, 12, 28)
        while monday >= rows[0][0]:
            p = [r for r in rows if r[0] <= monday][-1][2]
            if p["published"] <= monday < p["expires"]:
                paid = p["salary_max"] if (p["salary_max"] or 0) > 0 and not p["hourly_rate"] else None
                for field in TAG_FIELDS:
                    for label in p["summary"][field]:
                        groups.setdefault((monday, field, label), []).append((p["published"] > monday - WEEK, paid))
            monday -= WEEK
    want = {k: (len(v), sum(new for new, _p in v), statistics.median(paid) if (paid := [p for _n, p in v if p is not None]) else None)
            for k, v in groups.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.skill_trend(spark, root).collect()} == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dictionary_gaps(spark, folder):
    root, named = data_dir(folder), {}
    dictionary = json.loads(duckdb.sql(f"SELECT body FROM read_parquet('{root}/keyword_dicts.parquet') WHERE dict_id = 1").fetchall()[0][0])
    for (website, web_id), rows in adverts(root).items():
        doc = json.loads(rows[-1][3])
        if website == A:
            doc = doc["pageProps"]["vacancy"][web_id]
            names = [x.get("value") for x in [*doc["settings"]["keywords"], *doc["skills"]]]
        else:
            names = [x.get("nosaukums") for x in [*doc["datorprasmes"], *doc["esco_prasmes"]]]
        for form in {trim(clean(n).lower()) for n in names if n is not None} - {""}:
            named.setdefault(form, []).append(website)
    want = {form: (len(sites), len(set(sites))) for form, sites in named.items()
            if not any(tags(clean(pad(form)).lower(), dictionary).values())}
    assert {r[0]: tuple(r[1:]) for r in jobs.dictionary_gaps(spark, root).collect()} == want and want
