"""Catalog search, dimension lists, relevance and summary exports.

Search predicates are plain Column expressions over the vacancies scan, so
Catalyst pushes them into the Parquet reader; the source is resolved to a
literal id first, which prunes the ``web_source`` partitions. Arguments left
out add no predicate; an explicit ``None`` is compared as SQL NULL, so it
keeps only rows whose column is NULL (or, for max_age, no rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions import parsing
from harvestry.functions.tagging import Taxonomy, add_tags, label_changes
from harvestry.functions.text import clean_text, pad, tag_text
from harvestry.operators.catalog import Catalog, lookup_side
from harvestry.session import EPOCH, ts_lit


class _Omitted:
    def __repr__(self) -> str:
        return "OMITTED"


OMITTED = _Omitted()

SEARCH_COLUMNS = [
    ("id", "db_id"), ("title", "title"), ("employer", "employer_id"), ("salary_min", "salary_min"),
    ("salary_max", "salary_max"), ("is_hourly_rate", "is_hourly_rate"), ("remote", "remote"),
    ("published", "published"), ("expires", "expires"), ("country", "country_id"), ("city", "city_id"),
    ("vacancy_web_id", "vacancy_web_id"), ("description", "description"),
    ("summarized_description", "summarized_description"),
]


def _and(conds: list[Column]) -> Column:
    """Conjunction for a WHERE clause, where NULL already counts as false.

    The conjuncts stay bare comparisons so Catalyst can push them into the
    Parquet scan; wrapping them in coalesce() would hide them from pushdown.
    """
    out = None
    for c in conds:
        out = c if out is None else (out & c)
    return F.lit(True) if out is None else out


def time_window_predicate(include_expired=False, max_age=OMITTED, as_of: dt.datetime = None) -> Column:
    """expires > cutoff (epoch when expired rows are included, else as_of) and published >= as_of - max_age days."""
    cutoff = EPOCH if include_expired else as_of
    conds = [F.col("expires") > ts_lit(cutoff)]
    if max_age is None:
        conds.append(F.lit(None).cast("boolean"))
    elif max_age is not OMITTED:
        conds.append(F.col("published") >= ts_lit(as_of - dt.timedelta(days=max_age)))
    return _and(conds)


def _membership(col: str, ids) -> Column | None:
    if ids is OMITTED:
        return None
    if ids is None:
        return F.col(col).isNull()
    ids = list(ids)
    if not ids:
        return None
    clean = sorted({int(i) for i in ids if i is not None})
    if not clean:
        return F.col(col).isNull()
    return F.col(col).isNull() | F.col(col).isin(clean)


def dimension_sets_predicate(employers=OMITTED, countries=OMITTED, cities=OMITTED) -> Column:
    """Each of employer, country and city is NULL or in its list; an empty or omitted list means all."""
    conds = [c for c in (_membership("employer", employers), _membership("country", countries),
                         _membership("city", cities)) if c is not None]
    return _and(conds)


def _flag(col: str, value) -> Column | None:
    if value is OMITTED:
        return None
    if value is None:
        return F.col(col).isNull()
    return F.col(col).isNull() | (F.col(col) == F.lit(bool(value)))


def salary_flags_predicate(min_salary=OMITTED, max_salary=OMITTED, salary_hourly=OMITTED,
                           remote_job=OMITTED) -> Column:
    """Flags NULL or equal to their argument; salary_max within [min_salary, max_salary] unless a bound is NULL."""
    conds = [c for c in (_flag("is_hourly_rate", salary_hourly), _flag("remote", remote_job)) if c is not None]
    band = []
    if min_salary is not OMITTED:
        band.append(F.lit(min_salary).cast("double") <= F.col("salary_max"))
    if max_salary is not OMITTED:
        band.append(F.col("salary_max") <= F.lit(max_salary).cast("double"))
    if band:
        conds.append(F.col("salary_min").isNull() | F.col("salary_max").isNull() | _and(band))
    return _and(conds)


def resolve_source_id(sources: DataFrame, website: str) -> int | None:
    """The id of the source with exactly this website (a one-row lookup in a small table)."""
    rows = sources.where(F.col("website") == F.lit(website)).select("id").limit(2).collect()
    return rows[0][0] if rows else None


def search_predicate(source_id, *, include_expired=False, employers=OMITTED, countries=OMITTED, cities=OMITTED,
                     min_salary=OMITTED, max_salary=OMITTED, salary_hourly=OMITTED, remote_job=OMITTED,
                     max_age=OMITTED, as_of: dt.datetime) -> Column:
    src = F.lit(False) if source_id is None else (F.col("web_source") == F.lit(source_id))
    return (
        src
        & time_window_predicate(include_expired, max_age, as_of)
        & dimension_sets_predicate(employers, countries, cities)
        & salary_flags_predicate(min_salary, max_salary, salary_hourly, remote_job)
    )


def vacancy_search(vacancies: DataFrame, sources: DataFrame, source: str, **params) -> DataFrame:
    """Search one source's vacancies; fourteen columns ordered by db_id, names left as ids."""
    pred = search_predicate(resolve_source_id(sources, source), **params)
    hits = vacancies.where(pred)
    return hits.select(*[F.col(a).alias(b) for a, b in SEARCH_COLUMNS]).orderBy("db_id")


def search_named_results(catalog: Catalog, source: str, **params) -> DataFrame:
    """vacancy_search with employer, country and city names attached (NULL when unknown)."""
    found = vacancy_search(catalog.vacancies, catalog.sources, source, **params)
    emp = catalog.employers.select(F.col("id").alias("employer_id"), F.col("title").alias("employer"))
    cty = lookup_side(catalog.countries.select(F.col("id").alias("country_id"), "country_code"))
    cit = lookup_side(catalog.cities.select(F.col("id").alias("city_id"), "city_name"))
    named = found.join(emp, "employer_id", "left").join(cty, "country_id", "left").join(cit, "city_id", "left")
    return named.select(
        "db_id", "title", "employer", "country_code", "city_name", "salary_min", "salary_max", "is_hourly_rate",
        "remote", "published", "expires", "vacancy_web_id",
    ).orderBy("db_id")


def dimension_list(catalog: Catalog) -> DataFrame:
    """Every employer, country and city as (dimension, db_id, name), ordered by id within each."""
    parts = [
        catalog.employers.select(F.lit("employer").alias("dimension"), F.col("id").alias("db_id"), F.col("title").alias("name")),
        catalog.countries.select(F.lit("country").alias("dimension"), F.col("id").alias("db_id"),
                                 F.col("country_code").alias("name")),
        catalog.cities.select(F.lit("city").alias("dimension"), F.col("id").alias("db_id"), F.col("city_name").alias("name")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("dimension", "db_id")


# ----------------------------------------------------------------- summaries


def relevant(summary: Column) -> Column:
    """A general keyword and at least one software, framework, language or technology tag."""
    def nonempty(f):
        return F.coalesce(F.size(summary[f]) > 0, F.lit(False))

    skills = nonempty("business_software") | nonempty("frameworks") | nonempty("programming_languages") | nonempty(
        "technologies")
    return summary.isNotNull() & nonempty("general_keywords") & skills


def relevance_filter(vacancies: DataFrame) -> DataFrame:
    """Relevant stored postings: id, web_source, vacancy_web_id."""
    return vacancies.where(F.coalesce(relevant(F.col("summarized_description")), F.lit(False))).select(
        "id", "web_source", "vacancy_web_id")


def relevance_prune(vacancies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opt-in pruning: (deleted rows (id, web_source, vacancy_web_id), remaining vacancies)."""
    keep = F.coalesce(relevant(F.col("summarized_description")), F.lit(False))
    deleted = vacancies.where(~keep).select("id", "web_source", "vacancy_web_id")
    return deleted, vacancies.where(keep)


def summary_json(vacancies: DataFrame) -> DataFrame:
    """id, summary_json: the stored summary as JSON text with NULL fields written as null."""
    return vacancies.select(
        "id", F.to_json(F.col("summarized_description"), {"ignoreNullFields": "false"}).alias("summary_json")
    )


def keyword_tags(vacancies: DataFrame, taxonomy: Taxonomy, plan: str = "auto") -> DataFrame:
    """id and the five tag lists of every stored description."""
    t = vacancies.select("id", tag_text(F.col("description")).alias("_t"))
    return add_tags(t, "_t", taxonomy, ["id"], plan=plan).select("id", *[
        "programming_languages", "frameworks", "technologies", "business_software", "general_keywords"])


def experience_years(vacancies: DataFrame, inflected: bool = False) -> DataFrame:
    """id, year_exp from every stored description (NULL read as '')."""
    t = F.lower(clean_text(F.coalesce(F.col("description"), F.lit(""))))
    return vacancies.select("id", parsing.experience_years(t, inflected).alias("year_exp"))


def clean_descriptions(vacancies: DataFrame) -> DataFrame:
    """id, cleaned: every stored description cleaned."""
    return vacancies.select("id", clean_text(F.col("description")).alias("cleaned"))


SUMMARY_FIELDS = ["languages", "frameworks", "year_exp", "technologies", "business_software",
                  "programming_languages", "general_keywords"]


def _with_tag_text(vacancies: DataFrame) -> DataFrame:
    """vacancies plus _t, the text of title and description that stored postings are tagged by."""
    return vacancies.withColumn("_t", F.lower(clean_text(F.concat(pad(F.col("title")), pad(F.col("description"))))))


def dictionary_impact(vacancies: DataFrame, current: Taxonomy, edited: Taxonomy) -> DataFrame:
    """Per category and label, how many stored postings have it under two dictionaries; see label_changes()."""
    return label_changes(_with_tag_text(vacancies).select("id", "_t"), "id", "_t", current, edited)


def _retagged(vacancies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """vacancies plus the recomputed summary fields (one projection with small dictionaries)."""
    t = _with_tag_text(vacancies)
    tagged = add_tags(t, "_t", taxonomy, ["id"])
    return tagged.withColumn(
        "languages", F.coalesce(F.col("summarized_description.languages"), F.array().cast("array<string>"))
    ).withColumn("year_exp", parsing.experience_years(F.col("_t")))


def retag(vacancies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """id and the seven summary fields recomputed from title and description (languages kept)."""
    return _retagged(vacancies, taxonomy).select("id", *SUMMARY_FIELDS)


def with_summaries(vacancies: DataFrame, summaries: DataFrame) -> DataFrame:
    """vacancies with their summaries replaced by those that retag() gave, other columns unchanged."""
    new = summaries.select("id", F.struct(*SUMMARY_FIELDS).alias("summary"))
    out = vacancies.join(new, "id")
    return out.select(*[F.col("summary").alias(c) if c == "summarized_description" else F.col(c) for c in vacancies.columns])


# Reference SQL (DuckDB, tables as views) for the example arguments of each search job.
SEARCH_TIME_WINDOW_SQL = """
SELECT id, published, expires FROM vacancies
WHERE expires > TIMESTAMP '2027-01-01 00:00:00'
  AND published >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
"""

SEARCH_DIMENSION_SETS_SQL = """
SELECT id, employer, country, city FROM vacancies
WHERE (employer IS NULL OR employer IN (1, 2, 3)) AND (country IS NULL OR country IN (1))
"""

SEARCH_SALARY_FLAGS_SQL = """
SELECT id, salary_min, salary_max, is_hourly_rate, remote FROM vacancies
WHERE (is_hourly_rate IS NULL OR is_hourly_rate = false)
  AND (remote IS NULL OR remote = true)
  AND (salary_min IS NULL OR salary_max IS NULL OR (1000 <= salary_max AND salary_max <= 2000))
"""

_SEARCH_WHERE = """
WHERE v.web_source = (SELECT id FROM sources WHERE website = 'jobs-alpha.example')
  AND v.expires > TIMESTAMP '2027-01-01 00:00:00'
  AND v.published >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 60 DAY
  AND (v.remote IS NULL OR v.remote = true)
  AND (v.salary_min IS NULL OR v.salary_max IS NULL OR (1000 <= v.salary_max AND v.salary_max <= 3000))
"""

VACANCY_SEARCH_SQL = """
SELECT v.id AS db_id, v.title, v.employer AS employer_id, v.salary_min, v.salary_max, v.is_hourly_rate, v.remote,
       v.published, v.expires, v.country AS country_id, v.city AS city_id, v.vacancy_web_id, v.description,
       v.summarized_description
FROM vacancies v
""" + _SEARCH_WHERE + "ORDER BY db_id"

SEARCH_NAMED_RESULTS_SQL = """
SELECT v.id AS db_id, v.title, e.title AS employer, c.country_code, ci.city_name, v.salary_min, v.salary_max,
       v.is_hourly_rate, v.remote, v.published, v.expires, v.vacancy_web_id
FROM vacancies v
LEFT JOIN employers e ON e.id = v.employer
LEFT JOIN countries c ON c.id = v.country
LEFT JOIN cities ci ON ci.id = v.city
""" + _SEARCH_WHERE + "ORDER BY db_id"

DIMENSION_LIST_SQL = """
SELECT 'employer' AS dimension, id AS db_id, title AS name FROM employers
UNION ALL SELECT 'country', id, country_code FROM countries
UNION ALL SELECT 'city', id, city_name FROM cities
ORDER BY dimension, db_id
"""

_RELEVANT = """(summarized_description IS NOT NULL
  AND coalesce(len(summarized_description.general_keywords), 0) > 0
  AND (coalesce(len(summarized_description.business_software), 0) > 0
       OR coalesce(len(summarized_description.frameworks), 0) > 0
       OR coalesce(len(summarized_description.programming_languages), 0) > 0
       OR coalesce(len(summarized_description.technologies), 0) > 0))"""

RELEVANCE_FILTER_SQL = "SELECT id, web_source, vacancy_web_id FROM vacancies WHERE " + _RELEVANT
RELEVANCE_PRUNE_SQL = "SELECT id, web_source, vacancy_web_id FROM vacancies WHERE NOT coalesce(" + _RELEVANT + ", false)"

# DuckDB's white-space class needs the separators spelled out; see functions.text.
CLEAN_TEXT_SQL = r"""
SELECT id, regexp_replace(translate(description, '();:,[]/{}<>?!.', '               '),
                          '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g') AS cleaned
FROM vacancies
"""

# RE2 has no look-behind and an ASCII-only \b, so non-ASCII letters are first
# replaced by an ASCII letter; word boundaries then fall in the same places.
EXPERIENCE_YEARS_SQL = r"""
SELECT id, coalesce(list_max(list_transform(
         regexp_extract_all(regexp_replace(lower(regexp_replace(
             translate(coalesce(description, ''), '();:,[]/{}<>?!.', '               '),
             '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')), '[^\x00-\x7F\P{L}]', 'x', 'g'),
           '\b([0-9]+)\+?\s+(?:year|years|gad)\b', 1),
         lambda x: CAST(x AS DOUBLE))), 0.0) AS year_exp
FROM vacancies
"""


def skill_demand(vacancies: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Demand per skill among live postings: one row per (web_source, category, label).

    Live means not expired at as_of. Columns: postings (count), remote_postings,
    salary_max_avg over postings with a non-zero maximum, and max_years, the
    largest required experience among them. Tags are exploded from the stored
    summaries and aggregated with partial (map-side) aggregation, so a label
    carried by most postings is reduced before the shuffle.
    """
    live = vacancies.where(F.col("expires") > ts_lit(as_of)).where(F.col("summarized_description").isNotNull())
    s = F.col("summarized_description")
    tagged = live.select(
        "web_source",
        "remote",
        "salary_max",
        s["year_exp"].alias("year_exp"),
        F.explode(F.array(*[
            F.struct(F.lit(cat).alias("category"), s[field].alias("labels"))
            for cat, field in [("programmingLanguages", "programming_languages"), ("frameworks", "frameworks"),
                               ("technologies", "technologies"), ("businessSoftware", "business_software"),
                               ("general", "general_keywords")]
        ])).alias("c"),
    ).select("web_source", "remote", "salary_max", "year_exp", "c.category",
             F.explode(F.array_distinct(F.col("c.labels"))).alias("label"))
    return tagged.groupBy("web_source", "category", "label").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("remote")).alias("remote_postings"),
        F.avg(F.when(F.col("salary_max") > 0, F.col("salary_max"))).alias("salary_max_avg"),
        F.max("year_exp").alias("max_years"),
    )


SKILL_DEMAND_SQL = """
WITH live AS (SELECT * FROM vacancies WHERE expires > TIMESTAMP '2027-01-01 00:00:00'
              AND summarized_description IS NOT NULL),
tags AS (
  SELECT web_source, remote, salary_max, summarized_description.year_exp AS year_exp, 'programmingLanguages' AS category,
         unnest(list_distinct(summarized_description.programming_languages)) AS label FROM live
  UNION ALL SELECT web_source, remote, salary_max, summarized_description.year_exp, 'frameworks',
         unnest(list_distinct(summarized_description.frameworks)) FROM live
  UNION ALL SELECT web_source, remote, salary_max, summarized_description.year_exp, 'technologies',
         unnest(list_distinct(summarized_description.technologies)) FROM live
  UNION ALL SELECT web_source, remote, salary_max, summarized_description.year_exp, 'businessSoftware',
         unnest(list_distinct(summarized_description.business_software)) FROM live
  UNION ALL SELECT web_source, remote, salary_max, summarized_description.year_exp, 'general',
         unnest(list_distinct(summarized_description.general_keywords)) FROM live)
SELECT web_source, category, label, count(*) AS postings, sum(CASE WHEN remote THEN 1 ELSE 0 END) AS remote_postings,
       avg(CASE WHEN salary_max > 0 THEN salary_max END) AS salary_max_avg, max(year_exp) AS max_years
FROM tags WHERE label IS NOT NULL GROUP BY web_source, category, label
"""


def employer_postings(catalog: Catalog, as_of: dt.datetime) -> DataFrame:
    """Postings per employer and source: totals, live and remote counts, salary maxima.

    One row per (web_source, employer_id), with the employer's name (NULL for
    postings without an employer). salary_max statistics ignore unstated (zero
    or NULL) maxima. The aggregation is partial (map-side), so an employer with
    a large share of all postings is reduced before the shuffle; the name
    lookup joins the small aggregate, not the postings.
    """
    v = catalog.vacancies
    stated = F.when(F.col("salary_max") > 0, F.col("salary_max"))
    agg = v.groupBy("web_source", F.col("employer").alias("employer_id")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("expires") > ts_lit(as_of)).alias("live_postings"),
        F.count_if(F.col("remote")).alias("remote_postings"),
        F.min(stated).alias("salary_max_min"),
        F.avg(stated).alias("salary_max_avg"),
        F.max(stated).alias("salary_max_max"),
    )
    names = catalog.employers.select(F.col("id").alias("employer_id"), F.col("title").alias("employer"))
    return agg.join(lookup_side(names), "employer_id", "left").select(
        "web_source", "employer_id", "employer", "postings", "live_postings", "remote_postings",
        "salary_max_min", "salary_max_avg", "salary_max_max",
    )


EMPLOYER_POSTINGS_SQL = """
SELECT v.web_source, v.employer AS employer_id, e.title AS employer, count(*) AS postings,
       sum(CASE WHEN v.expires > TIMESTAMP '2027-01-01 00:00:00' THEN 1 ELSE 0 END) AS live_postings,
       sum(CASE WHEN v.remote THEN 1 ELSE 0 END) AS remote_postings,
       min(CASE WHEN v.salary_max > 0 THEN v.salary_max END) AS salary_max_min,
       avg(CASE WHEN v.salary_max > 0 THEN v.salary_max END) AS salary_max_avg,
       max(CASE WHEN v.salary_max > 0 THEN v.salary_max END) AS salary_max_max
FROM vacancies v LEFT JOIN employers e ON e.id = v.employer
GROUP BY v.web_source, v.employer, e.title
"""
