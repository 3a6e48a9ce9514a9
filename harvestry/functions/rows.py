"""Row selection that keeps expensive projections evaluated once.

A Filter whose condition reads columns defined by an expensive projection
(JSON parsing of a whole body) is pushed below that projection by the
optimizer, with every column reference replaced by its defining expression:
a condition reading ten parsed fields then parses the body ten more times.
``keep_where`` selects rows with a generator instead (each row yields zero
or one copy of itself), which the optimizer does not push down, so the
condition reads the already-computed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows of df for which condition is true (NULL counts as false), same columns."""
    cond = F.col(condition) if isinstance(condition, str) else condition
    packed = F.struct(F.coalesce(cond, F.lit(False)).alias("_keep"), *[F.col(c) for c in df.columns])
    kept = df.select(F.inline(F.filter(F.array(packed), lambda r: r["_keep"])))
    return kept.drop("_keep")
