"""Stable, dense id assignment without a single-task window.

New rows get ids ``base + rank`` where rank is the row's 1-based position in a
total order of key columns. A global ``row_number()`` would move every row
into one task, so the rows are range-partitioned on the key, sorted inside each partition and numbered
there; per-partition row counts (one number per partition) give the offsets.
The numbered rows are checkpointed too, so the counts and the ids come from
the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def next_id_base(table: DataFrame, id_col: str = "id") -> int:
    """Largest existing id, or 0 for an empty table (one number reaches the driver)."""
    value = table.agg(F.max(id_col)).collect()[0][0]
    return int(value or 0)


def assign_ids(df: DataFrame, order_cols: list[str], base: int, id_col: str = "id",
               num_partitions: int | None = None) -> DataFrame:
    """Add id_col = base + rank of each row in order_cols order (order_cols must be unique per row)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    numbered = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = {r[0]: r[1] for r in numbered.groupBy(pid.alias("p")).count().collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return numbered.drop("_mid").withColumn(id_col, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (pid + 1).cast("int"))
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return numbered.withColumn(id_col, (F.lit(base).cast("bigint") + offset + row + 1).cast("bigint")).drop("_mid")


def assign_ids_per_group(df: DataFrame, group_col: str, order_cols: list[str], bases: dict) -> DataFrame:
    """Add id = bases[group] + rank of the row within its group in order_cols order.

    Groups are few (a handful of dimensions). The rows are numbered over
    (group, order_cols) and each group's offset is subtracted (one count per
    group reaches the driver).
    """
    base = F.lit(0).cast("bigint")
    for g, b in bases.items():
        base = F.when(F.col(group_col) == F.lit(g), F.lit(b).cast("bigint")).otherwise(base)
    ranked = assign_ids(df, [group_col, *order_cols], 0, id_col="_rank")
    counts = sorted((r[0], r[1]) for r in ranked.groupBy(group_col).count().collect())
    start, running = F.lit(0).cast("bigint"), 0
    for g, n in counts:
        start = F.when(F.col(group_col) == F.lit(g), F.lit(running).cast("bigint")).otherwise(start)
        running += n
    return ranked.withColumn("id", (base + F.col("_rank") - start).cast("bigint")).drop("_rank")
