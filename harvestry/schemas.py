"""Declared schemas of the landed inputs and the six catalog tables.

Tables are always read with these schemas, never inferred, so a batch with a
missing column or a changed type fails loudly at the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SUMMARY = _struct(
    ("languages", T.ArrayType(S)),
    ("frameworks", T.ArrayType(S)),
    ("year_exp", D),
    ("technologies", T.ArrayType(S)),
    ("business_software", T.ArrayType(S)),
    ("programming_languages", T.ArrayType(S)),
    ("general_keywords", T.ArrayType(S)),
)

PAYLOADS = _struct(
    ("fetch_id", L),
    ("website", S),
    ("kind", S),
    ("web_id", S),
    ("scan_id", L),
    ("page_offset", I),
    ("fetched_at", TS),
    ("landed_at", TS),
    ("status", I),
    ("body", S),
)
ATTACHMENTS = _struct(("file_id", S), ("web_id", S), ("fetched_at", TS), ("status", I), ("content_type", S))
OCR_TEXT = _struct(("file_id", S), ("langs", S), ("text", S))
KEYWORD_DICTS = _struct(("dict_id", L), ("name", S), ("body", S))

SOURCES = _struct(
    ("id", L),
    ("website", S),
    ("scanning", B),
    ("status_updated", TS),
    ("rescan_interval_s", L),
    ("scanning_time_s", L),
)
EMPLOYERS = _struct(("id", L), ("title", S))
CITIES = _struct(("id", L), ("city_name", S))
COUNTRIES = _struct(("id", L), ("country_code", S))
VACANCIES = _struct(
    ("id", L),
    ("title", S),
    ("employer", L),
    ("salary_min", D),
    ("salary_max", D),
    ("is_hourly_rate", B),
    ("remote", B),
    ("published", TS),
    ("expires", TS),
    ("country", L),
    ("city", L),
    ("last_checked", TS),
    ("vacancy_web_id", S),
    ("web_source", L),
    ("description", S),
    ("summarized_description", SUMMARY),
    ("fetched_at", TS),
)
UNSCANNED_VACANCIES = _struct(("id", L), ("vacancy_web_id", S), ("web_source", L), ("last_checked", TS))

INPUT_TABLES = {
    "payloads": PAYLOADS,
    "attachments": ATTACHMENTS,
    "ocr_text": OCR_TEXT,
    "keyword_dicts": KEYWORD_DICTS,
}
CATALOG_TABLES = {
    "sources": SOURCES,
    "employers": EMPLOYERS,
    "cities": CITIES,
    "countries": COUNTRIES,
    "vacancies": VACANCIES,
    "unscanned_vacancies": UNSCANNED_VACANCIES,
}
ALL_TABLES = {**INPUT_TABLES, **CATALOG_TABLES}

# Canonical posting produced by both normalisers.
POSTING = _struct(
    ("website", S),
    ("fetch_id", L),
    ("fetched_at", TS),
    ("web_id", S),
    ("title", S),
    ("employer", S),
    ("salary_min", D),
    ("salary_max", D),
    ("hourly_rate", B),
    ("remote", B),
    ("published", TS),
    ("expires", TS),
    ("country_code", S),
    ("city_name", S),
    ("description", S),
    ("summarized_description", SUMMARY),
)
POSTING_COLUMNS = [f.name for f in POSTING.fields]

# Nested-format detail advert, with loosely typed leaves read as text.
_VALUE_LIST = T.ArrayType(_struct(("value", S)))
NESTED_ADVERT = _struct(
    ("position", S),
    ("employerName", S),
    ("settings", _struct(("keywords", _VALUE_LIST), ("dateStart", S), ("dateTo", S))),
    ("skills", _VALUE_LIST),
    ("languages", T.ArrayType(_struct(("iso", S)))),
    ("nativeTranslation", _struct(("content", S))),
    (
        "details",
        _struct(
            ("standardDetails", T.ArrayType(_struct(("content", S)))),
            ("fileDetails", _struct(("fileId", S))),
        ),
    ),
    (
        "highlights",
        _struct(
            ("location", _struct(("countryId", S), ("townId", S))),
            ("salaryFrom", S),
            ("salaryTo", S),
            ("ratePer", S),
            ("remoteWork", S),
        ),
    ),
)
NESTED_BODY = _struct(
    (
        "pageProps",
        _struct(
            ("vacancy", T.MapType(S, S)),
            (
                "locations",
                _struct(
                    ("countries", T.MapType(S, _struct(("iso", S)))),
                    ("towns", T.ArrayType(_struct(("id", S), ("name", S)))),
                ),
            ),
        ),
    )
)
_NAME_LIST = T.ArrayType(_struct(("nosaukums", S)))
FLAT_BODY = _struct(
    ("profesija", S),
    ("uznemums", S),
    ("datorprasmes", _NAME_LIST),
    ("esco_prasmes", _NAME_LIST),
    ("papildus_prasibas", S),
    ("darba_apraksts", S),
    ("valodu_zinasanas", T.ArrayType(_struct(("valoda", S)))),
    ("adrese", S),
    ("alga_no_lidz", S),
    ("ir_attalinati_veicams_darbs", S),
    ("publicesanas_datums", S),
    ("aktuala_lidz", S),
)
LISTING_NESTED = _struct(("vacancies", T.ArrayType(_struct(("id", S), ("categories", T.ArrayType(S))))))
LISTING_FLAT = T.ArrayType(_struct(("id", S)))
