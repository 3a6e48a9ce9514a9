"""Comparison helpers shared by the tests."""

import datetime as dt
import math
from collections import Counter

import duckdb


def norm(v):
    """A hashable, order-insensitive-where-meaningless form of a Spark or DuckDB value."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duck_rows(sql: str, root: str, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(norm(tuple(r)) for r in con.execute(sql).fetchall())


TABLES = ["payloads", "attachments", "ocr_text", "sources", "keyword_dicts", "employers", "cities", "countries",
          "vacancies", "unscanned_vacancies"]
