"""Session helpers: the checkpoint folder and the reference time."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)


def ts_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz") if not isinstance(value, Column) else value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session.

    Taken from the SparkContext or the 'spark.checkpoint.dir' setting. Only a
    local-mode session without either gets a private temporary folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="harvestry-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of df with a reliable checkpoint in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
