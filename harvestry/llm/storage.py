"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.session import ensure_checkpoint_dir

BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the session's checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation.
    The folder lives as long as the checkpoint folder: results are read lazily.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of df whose id is listed in ids.

    A list of at most BROADCAST_ROWS longs (4 MB) is broadcast, which spares
    shuffling the texts of df; a longer one is joined by shuffling both sides.
    """
    few = ids.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")
