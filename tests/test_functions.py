"""Edge cases of the column functions on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestry.functions import parsing, text
from harvestry.functions.tagging import Taxonomy, add_tags, taxonomy_rows
from tests.conftest import data_dir


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "raw, years",
    [("2+ years", 2), ("3-5 years", 5), ("2.5 years", 5), ("1 year 12 years", 12), ("10+years", 0),
     ("3 gad.", 3), ("3 gadu", 0), ("3 gadā", 0), ("no figure", 0), ("x3 years", 0)],
)
def test_experience_years(spark, raw, years):
    t = F.lower(text.clean_text(F.col("v")))
    assert one(spark, parsing.experience_years(t), raw) == years


@pytest.mark.parametrize("raw, years", [("3 gadu", 3), ("3 gadā", 3), ("vismaz 4 gadus", 4), ("5 gadījumi", 0),
                                        ("2+ years", 2)])
def test_experience_years_inflected(spark, raw, years):
    t = F.lower(text.clean_text(F.col("v")))
    assert one(spark, parsing.experience_years(t, inflected=True), raw) == years


@pytest.mark.parametrize(
    "raw, country, city",
    [("Latvija, Vidzeme, Cēsis", "Latvija", "Cēsis"), ("Latvija, Vidzeme, LV-4101, Cēsis", "Latvija", "Cēsis"),
     ("Latvija, Vidzeme, LV-4101", "Latvija", None), ("Latvija, Rīga", "Latvija", None), (None, None, None)],
)
def test_address_split(spark, raw, country, city):
    r = one(spark, parsing.address_split(F.col("v")), raw)
    assert (r["country_code"], r["city_name"]) == (country, city)


@pytest.mark.parametrize(
    "raw, lo, hi, ok",
    [("1200-1800", 1200, 1800, True), ("1500", 1500, 1500, True), ("7.5 - 9", 7.5, 9, True),
     ("1200-", None, None, False), ("1200,5", None, None, False), ("", None, None, False), (None, None, None, False)],
)
def test_salary_range_split(spark, raw, lo, hi, ok):
    r = one(spark, parsing.salary_range_split(F.col("v")), raw)
    assert (r["valid"], r["salary_min"], r["salary_max"]) == (ok, lo, hi)


@pytest.mark.parametrize(
    "frm, to, rate, expected",
    [(None, None, "MONTHLY", (True, 0.0, 0.0, False)), ("900", None, "MONTHLY", (True, 900.0, 900.0, False)),
     (None, "900", None, (True, 0.0, 900.0, True)), ("0", "500", "YEARLY", (True, 0.0, 500.0, True)),
     ("1200,50", None, "MONTHLY", (False, None, None, False)), ("", "", "HOURLY", (True, 0.0, 0.0, True))],
)
def test_salary_bounds(spark, frm, to, rate, expected):
    df = spark.createDataFrame([(frm, to, rate)], "f string, t string, r string")
    r = df.select(parsing.salary_bounds("f", "t", "r").alias("s")).collect()[0]["s"]
    assert (r["valid"], r["salary_min"], r["salary_max"], r["is_hourly_rate"]) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("2025-03-01T10:00:00+02:00", dt.datetime(2025, 3, 1, 8, 0)), ("2025-03-01", dt.datetime(2025, 3, 1)),
     ("2025-03-01 10:00", dt.datetime(2025, 3, 1, 10, 0)), ("2025-03-01T10:00:00Z", dt.datetime(2025, 3, 1, 10)),
     ("2025-03-01T23:30:00-01:00", dt.datetime(2025, 3, 2, 0, 30)), ("20261103", None), ("03.11.2026", None),
     ("2026-13-45", None), ("2025", None), (None, None)],
)
def test_parse_iso_utc(spark, raw, expected):
    assert one(spark, parsing.parse_iso_utc(F.col("v")), raw) == expected


@pytest.mark.parametrize("raw, flag", [(None, False), ("", False), ("0", False), ("false", False), ("FALSE", False),
                                       ("true", True), ("1", True), ("yes", True)])
def test_truthy(spark, raw, flag):
    assert one(spark, parsing.truthy(F.col("v")), raw) is flag


@pytest.mark.parametrize(
    "raw, expected",
    [("<li>Java</li><li>SQL</li>", "JavaSQL"),
     ("a<!-- x -->b<script>var p='</p>';</script>c<style>p{}</style>d", "abcd"),
     ("&amp;lt; &amacr; &nbsp;&#228;&#xE4;&copy;", "&lt; ā  ää©"),
     ("no entities", "no entities"), ("&unknownentity; & alone", "&unknownentity; & alone")],
)
def test_html_to_text(spark, raw, expected):
    df = text.with_html_text(spark.createDataFrame([(raw,)], "v string"), F.col("v"), "r")
    assert df.collect()[0]["r"] == expected


def test_clean_text_collapses_unicode_white_space(spark):
    raw = "a(b)c;d:e,f[g]h/i{j}k<l>m?n!o.p   　\x1c\x85q\t\nr +#-\"'"
    assert one(spark, text.clean_text(F.col("v")), raw) == "a b c d e f g h i j k l m n o p q r +#-\"'"


def test_clean_text_is_idempotent(spark):
    raw = " x ..  y  z "
    once = one(spark, text.clean_text(F.col("v")), raw)
    assert one(spark, text.clean_text(F.col("v")), once) == once == " x y z "


@pytest.fixture(scope="module")
def default_dictionary(spark):
    rows = taxonomy_rows(spark.read.parquet(data_dir("sf0.01") + "/keyword_dicts.parquet"))
    return Taxonomy.from_scan(rows, 1), Taxonomy.from_scan(rows, 2)


@pytest.mark.parametrize("plan", ["expression", "join"])
@pytest.mark.parametrize(
    "raw, field, labels",
    [("JavaScript", "programming_languages", ["Java", "JavaScript"]),
     ("scalable", "programming_languages", ["Scala"]),
     ("DATUBĀZES", "general_keywords", ["Data"]),
     ("good algorithms", "programming_languages", []),
     ("Go, Docker", "technologies", ["Docker"]),
     ("Go, Docker", "programming_languages", ["Go"])],
)
def test_keyword_tags_examples(spark, default_dictionary, raw, field, labels, plan):
    small, _ = default_dictionary
    df = spark.createDataFrame([(1, raw)], "id long, v string").withColumn("t", text.tag_text(F.col("v")))
    out = add_tags(df, "t", small, ["id"], plan=plan).collect()[0]
    assert out[field] == labels


def test_tag_plans_agree_on_extended_dictionary(spark, default_dictionary):
    _, large = default_dictionary
    vac = spark.read.parquet(data_dir("sf0.01") + "/vacancies.parquet").select("id", "description")
    df = vac.withColumn("t", text.tag_text(F.col("description"))).drop("description")
    expr_cols = ["programming_languages", "frameworks", "technologies", "business_software", "general_keywords"]
    by_join = {r["id"]: tuple(tuple(r[c]) for c in expr_cols) for r in add_tags(df, "t", large, ["id"], "join").collect()}
    # The expression plan is normally reserved for small dictionaries; here it is the brute-force check.
    rows = [tuple(r) for r in large.rows.collect()]
    from harvestry.functions.tagging import _compile

    cols = _compile(rows, "t")
    by_expr = {r["id"]: tuple(tuple(r[c]) for c in expr_cols)
               for r in df.select("id", *[cols[c].alias(c) for c in expr_cols]).collect()}
    assert by_join == by_expr
    assert any(any(v) for v in by_join.values())


def test_possible_hits_keep_every_match_and_little_else(spark):
    from harvestry.functions.tagging import possible_hits

    patterns = ["java", "javascript", "c++ ", "c", ".net", "go ", "data\x01", "datu bāze"]
    texts = [" we use javascript and c++ daily ", " go", " going .net datu bāzes ", "java c", "", None,
             " nothing here " * 50 + "go ", " data\x01 \n c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", possible_hits("t", patterns).alias("hits")).collect():
        assert (row.t is None) == (row.hits is None)
        assert [" " + p in (row.t or "") for p in patterns] == [" " + p in (row.hits or "") for p in patterns]
        assert len(row.hits or "") < 100
    assert df.select(possible_hits("t", [""]).alias("hits")).where("contains(hits, ' ')").count() == 6
    assert df.select(possible_hits("t", [])).count() == len(texts)


def test_clean_text_changes_no_other_character(spark):
    import re

    every = "".join(f"{chr(c)}x" for c in range(1, 0x3100)) + "\U0001F600 \t\u2003(.x" + "".join(map(chr, range(1, 0x3100)))
    unwanted = re.escape(text.CLEAN_PUNCTUATION + text.WHITESPACE_CHARS)
    assert one(spark, text.clean_text("v"), every) == re.sub(f"[{unwanted}]+", " ", every)


def test_possible_hits_leave_out_words_that_only_begin_like_a_pattern(spark):
    from harvestry.functions.tagging import possible_hits

    text = " javelin goose " * 50 + " java script rubyon ruby on rails java"
    hits = one(spark, possible_hits("v", ["java", "javascript", "go ", "ruby", "ruby on rails", "x" * 2000]), text)
    assert sorted(hits.replace("\x01", "").split(" ")) == sorted(["", "java", "ruby", "ruby", "on", "rails"])


def test_years_of_experience_begin_at_a_number(spark):
    texts = {" a9 years 3 years ": 3, "12+ gad": 12, " ā7 years _8 years ": 0, " 5.25 years ": 25, "10years 4 yearss": 0, " ²6 years ": 0}
    assert {t: one(spark, parsing.experience_years("v"), t) for t in texts} == texts


def test_numeric_references_follow_html5(spark):
    import html

    raw = "&#128;&#0;&#xD800;&#1;&#x110000;&#65;&#x1F600;&#99999999999999999999;"
    assert one(spark, text.decode_entities("v"), raw) == html.unescape(raw)


def test_label_changes_of_an_edited_dictionary(spark, tmp_path):
    import json

    from harvestry.functions.tagging import Taxonomy, label_changes

    old = {"general": {"Dev": ["dev", "coder "]}, "frameworks": {"Dev": ["dev"], "Gone": ["gone"]}}
    new = {"frameworks": {"New": ["né"], "Dev": ["coder "]}, "general": {"Dev": ["coder ", "dev"]}, "unknown": {"Z": ["dev"]}}
    files = []
    for i, body in enumerate((old, new)):
        files.append(str(tmp_path / f"{i}.json"))
        (tmp_path / f"{i}.json").write_text(json.dumps(body, indent=1))
    texts = [" developer ", " coder gone ", " a coders ", " né gone dev ", " ", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    first, second = (Taxonomy.from_file(spark, f) for f in files)

    def by_python():
        for cat, label in {(c, x) for d in (old, new) for c in d for x in d[c]}:
            has = [{i for i, t in enumerate(texts) if cat != "unknown" and any(" " + p in (t or "") for p in d.get(cat, {}).get(label, []))}
                   for d in (old, new)]
            yield cat, label, len(has[0]), len(has[1]), len(has[1] - has[0]), len(has[0] - has[1])

    assert {tuple(r) for r in label_changes(df, "id", "t", first, second).collect()} == set(by_python())
    assert not label_changes(df, "id", "t", first, first).where("n_gained + n_lost > 0").collect()
