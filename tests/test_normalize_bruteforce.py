"""Normalisers, quarantine and listing scans against a plain-Python, row-at-a-time
reading of the same payloads.

The Python side uses json, re and html.unescape only, one payload at a time,
and follows the posting rules directly; the Spark side is the library. Both
read the whole payload table of a test folder.
"""

import datetime as dt
import html
import json
import re

import duckdb
import pytest

from harvestry.plans import jobs
from tests.conftest import data_dir

A, B = "jobs-alpha.example", "vakances-beta.example"
PUNCT = "();:,[]/{}<>?!."
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}:\d{2})?)?$", re.ASCII)
NUM = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")
DEC = re.compile(r"^[0-9]+(\.[0-9]+)?$")
FIELDS = {"programmingLanguages": "programming_languages", "frameworks": "frameworks", "technologies": "technologies",
          "businessSoftware": "business_software", "general": "general_keywords"}


def text(v):
    """A JSON leaf as the text a string column holds."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def clean(s):
    s = "".join(" " if ch in PUNCT or ch in WS else ch for ch in s)
    return re.sub(" +", " ", s)


def strip_html(s):
    s = re.sub(r"<!--.*?-->", "", s, flags=re.S)
    s = re.sub(r"<(script|style)\b[^>]*>.*?</\1\s*>", "", s, flags=re.S | re.I)
    s = re.sub(r"<[^>]*>", "", s, flags=re.S)
    return html.unescape(s)


def trim(s):
    return None if s is None else s.strip(WS)


def iso(s):
    if s is None:
        return None
    m = ISO.match(s)
    if not m:
        return None
    try:
        wall = dt.datetime.fromisoformat(m.group(1) + ("T" + m.group(2) if m.group(2) else ""))
    except ValueError:
        return None
    z = m.group(3)
    if z and z != "Z":
        sign = -1 if z[0] == "-" else 1
        wall -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return wall


def truthy(v):
    return not (v is None or v is False or v == 0 and not isinstance(v, str) or
                (isinstance(v, str) and v.lower() in ("", "0", "false")))


def years(t, units=("year", "years", "gad")):
    found = re.findall(r"(?<![^\W])([0-9]+)\+?\s+(?:%s)(?![^\W])" % "|".join(units), t)
    return float(max(int(x) for x in found)) if found else 0.0


def tags(t, dictionary):
    out = {f: [] for f in FIELDS.values()}
    for cat, labels in dictionary.items():
        if cat in FIELDS:
            out[FIELDS[cat]] = [lab for lab, pats in labels.items() if any(" " + p in t for p in pats)]
    return out


def pad(x):
    return " " + (x or "") + " "


def summary(text_to_tag, languages, dictionary):
    t = clean(text_to_tag).lower()
    s = tags(t, dictionary)
    s["year_exp"] = years(t)
    s["languages"] = list(languages or [])
    return s


def expected(root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT fetch_id, website, web_id, fetched_at, body FROM "
                       f"read_parquet('{root}/payloads.parquet') WHERE kind='detail' AND status < 400 "
                       f"AND website IN ('{A}', '{B}')").fetchall()
    ok_files = {r[0] for r in con.execute(f"SELECT file_id FROM read_parquet('{root}/attachments.parquet') "
                                          f"WHERE status = 200").fetchall()}
    ocr = {(r[0], r[1]): r[2] for r in con.execute(f"SELECT file_id, langs, text FROM "
                                                   f"read_parquet('{root}/ocr_text.parquet')").fetchall()}
    body = con.execute(f"SELECT body FROM read_parquet('{root}/keyword_dicts.parquet') WHERE dict_id = 1").fetchall()
    dictionary = json.loads(body[0][0])
    out = {}
    for fetch_id, website, web_id, _fetched, raw in rows:
        try:
            doc = json.loads(raw)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        rec = nested(doc, web_id, ok_files, ocr, dictionary) if website == A else flat(doc, dictionary)
        if rec is not None:
            out[fetch_id] = rec
    return out


def nested(doc, web_id, ok_files, ocr, dictionary):
    props = doc.get("pageProps") or {}
    vac = props.get("vacancy") or {}
    if not isinstance(vac, dict) or web_id not in vac:
        return None
    adv = vac[web_id] or {}
    settings, details = adv.get("settings") or {}, adv.get("details")
    high = adv.get("highlights") or {}
    loc = props.get("locations") or {}
    towns, countries = loc.get("towns"), loc.get("countries") or {}
    langs = adv.get("languages")
    if any(x is None for x in (settings.get("keywords"), adv.get("skills"), langs, details, towns)):
        return None
    if "nativeTranslation" in adv:
        if adv["nativeTranslation"] is None:
            return None
        raw = pad(text((adv["nativeTranslation"] or {}).get("content")))
    else:
        sections = (details or {}).get("standardDetails")
        if sections is None:
            return None
        raw = "".join(pad(s.get("content")) for s in sections if s.get("content") not in (None, ""))
    isos = [text(x.get("iso")) for x in langs]
    file_id = ((details or {}).get("fileDetails") or {}).get("fileId")
    if file_id:
        want = "eng" if "en" in isos and "lv" not in isos else "lav" if "lv" in isos and "en" not in isos else "eng+lav"
        if file_id in ok_files and (file_id, want) in ocr:
            raw += pad(ocr[(file_id, want)])
    country_id = text((high.get("location") or {}).get("countryId"))
    if country_id is None or country_id not in countries:
        return None
    town_id = text((high.get("location") or {}).get("townId"))
    city = next((text(t.get("name")) for t in towns if text(t.get("id")) == town_id), None) if town_id else None
    published, expires = iso(text(settings.get("dateStart"))), iso(text(settings.get("dateTo")))
    if published is None or expires is None:
        return None
    vals = []
    for v in (text(high.get("salaryFrom")), text(high.get("salaryTo"))):
        if v is None or v == "" or (NUM.match(v) and float(v) == 0):
            vals.append(None)
        elif NUM.match(v):
            vals.append(float(v))
        else:
            return None
    s_min = vals[0] if vals[0] is not None else 0.0
    s_max = vals[1] if vals[1] is not None else s_min
    d = strip_html(raw)
    t2t = (pad(text(adv.get("position"))) + "".join(pad(text(k.get("value"))) for k in settings["keywords"])
           + "".join(pad(text(k.get("value"))) for k in adv["skills"]) + pad(clean(d)))
    return dict(title=text(adv.get("position")), employer=text(adv.get("employerName")), salary_min=s_min,
                salary_max=s_max, hourly_rate=text(high.get("ratePer")) != "MONTHLY", remote=truthy(high.get("remoteWork")),
                published=published, expires=expires, country_code=text((countries[country_id] or {}).get("iso")),
                city_name=city, description=trim(d), summary=summary(t2t, isos, dictionary))


def flat(doc, dictionary):
    arrays = [doc.get(k) for k in ("datorprasmes", "esco_prasmes", "valodu_zinasanas")]
    if any(not isinstance(a, list) for a in arrays):
        return None
    sal = text(doc.get("alga_no_lidz"))
    if sal is None:
        return None
    parts = sal.split("-")
    lo, hi = parts[0].strip(WS), parts[-1].strip(WS)
    if not (DEC.match(lo) and DEC.match(hi)):
        return None
    published, expires = iso(text(doc.get("publicesanas_datums"))), iso(text(doc.get("aktuala_lidz")))
    if published is None or expires is None:
        return None
    addr = text(doc.get("adrese"))
    country = city = None
    if addr is not None:
        tok = addr.split(",")
        country = tok[0].strip(WS)
        if len(tok) >= 3:
            city = (tok[3].strip(WS) if len(tok) > 3 else None) if "LV-" in tok[2] else tok[2].strip(WS)
    desc = text(doc.get("darba_apraksts"))
    d = strip_html(desc) if desc is not None else None
    extra = text(doc.get("papildus_prasibas"))
    t2t = (pad(text(doc.get("profesija"))) + "".join(pad(text(x.get("nosaukums"))) for x in arrays[0])
           + "".join(pad(text(x.get("nosaukums"))) for x in arrays[1]) + (pad(extra) if extra else "")
           + pad(clean(d) if d is not None else None))
    langs = [text(x.get("valoda")) for x in arrays[2]]
    return dict(title=text(doc.get("profesija")), employer=text(doc.get("uznemums")), salary_min=float(lo),
                salary_max=float(hi), hourly_rate=None, remote=truthy(doc.get("ir_attalinati_veicams_darbs")),
                published=published, expires=expires, country_code=country, city_name=city,
                description=trim(d), summary=summary(t2t, langs, dictionary))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalisers_match_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    want = expected(root)
    got = {}
    for df in (jobs.normalize_nested(spark, root, publish=False), jobs.normalize_flat(spark, root, publish=False)):
        for r in df.collect():
            d = r.asDict(recursive=True)
            s = d.pop("summarized_description")
            d = {k: d[k] for k in ("title", "employer", "salary_min", "salary_max", "hourly_rate", "remote",
                                   "published", "expires", "country_code", "city_name", "description")}
            d["summary"] = s
            got[r["fetch_id"]] = d
    assert set(got) == set(want)
    mismatched = [(k, f, got[k][f], want[k][f]) for k in want for f in want[k] if got[k][f] != want[k][f]]
    assert not mismatched, mismatched[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    accepted = set(expected(root))
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT fetch_id, website, web_id, status, body FROM "
                       f"read_parquet('{root}/payloads.parquet') WHERE kind = 'detail'").fetchall()
    want = {}
    for fetch_id, website, web_id, status, raw in rows:
        if website not in (A, B):
            reason = "unknown_source"
        elif status >= 400:
            reason = "http_status"
        else:
            try:
                doc = json.loads(raw)
            except ValueError:
                doc = None
            if not isinstance(doc, dict):
                reason = "bad_json"
            elif website == A and web_id not in (((doc.get("pageProps") or {}).get("vacancy")) or {}):
                reason = "not_found"
            else:
                reason = None if fetch_id in accepted else "invalid"
        want[fetch_id] = reason
    got = {r["fetch_id"]: r["reject_reason"] for r in jobs.payload_quarantine(spark, root, publish=False).collect()}
    assert got == want


def listed_by_python(root):
    """(website, scan_id, web_id) of good scans, read one listing body at a time."""
    return listed_by_python_from(duckdb.connect(), f"read_parquet('{root}/payloads.parquet')")


def listed_by_python_from(con, relation):
    rows = con.execute(f"SELECT DISTINCT fetch_id, website, scan_id, page_offset, status, body FROM "
                       f"{relation} WHERE kind = 'listing'").fetchall()
    out = set()
    pages = {}
    for _f, website, scan_id, offset, status, raw in rows:
        try:
            doc = json.loads(raw) if status < 400 else None
        except ValueError:
            doc = None
        if website == A and isinstance(doc, dict) and isinstance(doc.get("vacancies"), list):
            for item in doc["vacancies"]:
                if 10 in (item.get("categories") or []) and item.get("id") is not None:
                    out.add((A, scan_id, str(int(item["id"]))))
        elif website == B:
            pages.setdefault(scan_id, {})[offset] = doc if isinstance(doc, list) else None
    for scan_id, by_offset in pages.items():
        ids, offset = set(), 0
        while offset in by_offset and by_offset[offset] is not None:
            ids |= {str(int(x["id"])) for x in by_offset[offset] if x.get("id") is not None}
            if len(by_offset[offset]) < 100:
                out |= {(B, scan_id, i) for i in ids}
                break
            offset += 100
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_scans_match_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    got = {(A, r["scan_id"], r["web_id"]) for r in jobs.listing_category_scan(spark, root).collect()}
    got |= {(B, r["scan_id"], r["web_id"]) for r in jobs.listing_paged_scan(spark, root).collect()}
    assert got == listed_by_python(root)


def reject_reason(website, web_id, status, raw, accepted_ids, fetch_id):
    if website not in (A, B):
        return "unknown_source"
    if status >= 400:
        return "http_status"
    try:
        doc = json.loads(raw)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "bad_json"
    if website == A and web_id not in (((doc.get("pageProps") or {}).get("vacancy")) or {}):
        return "not_found"
    return None if fetch_id in accepted_ids else "invalid"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_cycle_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    as_of = dt.datetime(2027, 1, 1)
    con = duckdb.connect()
    accepted = set(expected(root))
    sources = dict(con.execute(f"SELECT id, website FROM read_parquet('{root}/sources.parquet')").fetchall())
    queue = con.execute(f"SELECT id, web_source, vacancy_web_id, last_checked FROM "
                        f"read_parquet('{root}/unscanned_vacancies.parquet')").fetchall()
    stored = {(s, w): i for i, s, w in con.execute(
        f"SELECT id, web_source, vacancy_web_id FROM read_parquet('{root}/vacancies.parquet')").fetchall()}
    max_id = max(stored.values(), default=0)
    latest = {}
    for fetch_id, website, web_id, fetched, status, raw in con.execute(
            f"SELECT DISTINCT fetch_id, website, web_id, fetched_at, status, body FROM "
            f"read_parquet('{root}/payloads.parquet') WHERE kind = 'detail' AND fetched_at <= TIMESTAMP "
            f"'2027-01-01 00:00:00'").fetchall():
        key = (website, web_id)
        if key not in latest or (fetched, fetch_id) > latest[key][0]:
            latest[key] = ((fetched, fetch_id), reject_reason(website, web_id, status, raw, accepted, fetch_id))
    want, inserted = {}, []
    for qid, source, web_id, checked in queue:
        if checked is None or checked > as_of - dt.timedelta(hours=2):
            continue
        hit = latest.get((sources.get(source), web_id))
        if hit is None:
            want[qid] = ["no_payload", False, None]
        elif hit[1] is not None:
            want[qid] = ["rejected", True, None]
        elif (source, web_id) in stored:
            want[qid] = ["already_stored", False, stored[(source, web_id)]]
        else:
            want[qid] = ["inserted", False, None]
            inserted.append(((source, web_id), qid))
    for rank, (_key, qid) in enumerate(sorted(inserted), start=1):
        want[qid][2] = max_id + rank
    got = {r["queue_id"]: [r["outcome"], r["reject_reason"] is not None, r["vacancy_id"]]
           for r in jobs.ingest_cycle(spark, root, publish=False).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_cycle_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    as_of = dt.datetime(2027, 1, 1)
    con = duckdb.connect()
    accepted = set(expected(root))
    sources = dict(con.execute(f"SELECT id, website FROM read_parquet('{root}/sources.parquet')").fetchall())
    details = con.execute(
        f"SELECT DISTINCT fetch_id, website, web_id, fetched_at, status, body FROM "
        f"read_parquet('{root}/payloads.parquet') WHERE kind = 'detail' AND fetched_at <= TIMESTAMP "
        f"'2027-01-01 00:00:00'").fetchall()
    by_key = {}
    for row in details:
        by_key.setdefault((row[1], row[2]), []).append(row)
    want = {}
    for vid, source, web_id, checked, expires, stored_fetch in con.execute(
            f"SELECT id, web_source, vacancy_web_id, last_checked, expires, fetched_at FROM "
            f"read_parquet('{root}/vacancies.parquet')").fetchall():
        due = checked is not None and checked <= as_of - dt.timedelta(days=5) and (
            expires is None or expires >= as_of - dt.timedelta(hours=24))
        if not due:
            continue
        newer = [r for r in by_key.get((sources.get(source), web_id), []) if stored_fetch is None or r[3] > stored_fetch]
        if not newer:
            want[vid] = ("no_payload", False)
            continue
        fetch_id, website, _w, _f, status, raw = max(newer, key=lambda r: (r[3], r[0]))
        reason = reject_reason(website, web_id, status, raw, accepted, fetch_id)
        want[vid] = ("rejected", True) if reason else ("updated", False)
    got = {r["vacancy_id"]: (r["outcome"], r["reject_reason"] is not None)
           for r in jobs.refresh_cycle(spark, root, publish=False).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discovery_cycle_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    as_of = dt.datetime(2027, 1, 1)
    con = duckdb.connect()
    stale = {}
    for sid, website, scanning, updated, rescan, limit in con.execute(
            f"SELECT id, website, scanning, status_updated, rescan_interval_s, scanning_time_s FROM "
            f"read_parquet('{root}/sources.parquet')").fetchall():
        interval = rescan if scanning is False else limit if scanning is True else None
        if updated is not None and interval is not None and as_of >= updated + dt.timedelta(seconds=interval):
            stale[website] = sid
    # Listings are read as of the cycle's time: later pages do not exist yet.
    view = f"(SELECT * FROM read_parquet('{root}/payloads.parquet') WHERE fetched_at <= TIMESTAMP '2027-01-01')"
    listed = listed_by_python_from(con, view)
    known = set(con.execute(f"SELECT web_source, vacancy_web_id FROM read_parquet('{root}/vacancies.parquet') UNION "
                            f"SELECT web_source, vacancy_web_id FROM read_parquet('{root}/unscanned_vacancies.parquet')"
                            ).fetchall())
    want = {(stale[w], i) for w, _scan, i in listed if w in stale} - known
    got = {(r["web_source"], r["vacancy_web_id"]) for r in jobs.discovery_cycle(spark, root, publish=False).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_upsert_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    postings = expected(root).values()
    want = set()
    for dim, table, col, field in (("employer", "employers", "title", "employer"),
                                   ("country", "countries", "country_code", "country_code"),
                                   ("city", "cities", "city_name", "city_name")):
        rows = con.execute(f"SELECT id, {col} FROM read_parquet('{root}/{table}.parquet')").fetchall()
        known, top = {name for _i, name in rows}, max((i for i, _n in rows), default=0)
        new = sorted({p[field] for p in postings if p[field] is not None} - known)
        want |= {(dim, name, top + rank) for rank, name in enumerate(new, start=1)}
    got = {tuple(r) for r in jobs.dimension_upsert(spark, root, publish=False).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vacancy_update_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    postings = expected(root)
    meta = {r[0]: r[1:] for r in con.execute(
        f"SELECT DISTINCT fetch_id, website, web_id, fetched_at, landed_at FROM "
        f"read_parquet('{root}/payloads.parquet') WHERE kind = 'detail'").fetchall()}
    sources = {w: i for i, w in con.execute(f"SELECT id, website FROM read_parquet('{root}/sources.parquet')").fetchall()}
    stored = {(s, w): (i, f) for i, s, w, f in con.execute(
        f"SELECT id, web_source, vacancy_web_id, fetched_at FROM read_parquet('{root}/vacancies.parquet')").fetchall()}
    best = {}
    for fetch_id in postings:
        website, web_id, fetched, landed = meta[fetch_id]
        key = (sources.get(website), web_id)
        if key not in stored or (stored[key][1] is not None and not fetched > stored[key][1]):
            continue
        if key not in best or (landed, fetch_id) > best[key][0]:
            best[key] = ((landed, fetch_id), fetch_id, fetched)
    want = {stored[k][0]: (postings[f]["title"], postings[f]["description"], fetched)
            for k, (_o, f, fetched) in best.items()}
    got = {r["id"]: (r["title"], r["description"], r["fetched_at"])
           for r in jobs.vacancy_update(spark, root, publish=False).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vacancy_insert_matches_row_at_a_time_reading(spark, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    postings = expected(root)
    meta = {r[0]: r[1:] for r in con.execute(
        f"SELECT DISTINCT fetch_id, website, web_id, landed_at FROM "
        f"read_parquet('{root}/payloads.parquet') WHERE kind = 'detail'").fetchall()}
    sources = {w: i for i, w in con.execute(f"SELECT id, website FROM read_parquet('{root}/sources.parquet')").fetchall()}
    stored = {(s, w): i for i, s, w in con.execute(
        f"SELECT id, web_source, vacancy_web_id FROM read_parquet('{root}/vacancies.parquet')").fetchall()}
    first = {}
    for fetch_id in postings:
        website, web_id, landed = meta[fetch_id]
        key = (sources.get(website), web_id)
        if key[0] is None or key[1] is None or key in stored:
            continue
        if key not in first or (landed, fetch_id) < first[key][0]:
            first[key] = ((landed, fetch_id), fetch_id)
    top = max(stored.values(), default=0)
    want = {(top + rank, key[0], key[1], postings[f]["title"])
            for rank, (key, (_o, f)) in enumerate(sorted(first.items()), start=1)}
    got = {(r["id"], r["web_source"], r["vacancy_web_id"], r["title"])
           for r in jobs.vacancy_insert(spark, root, publish=False).collect()}
    assert got == want
