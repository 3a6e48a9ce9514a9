"""Reading the landed inputs and the catalog with their declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from harvestry import schemas
from harvestry.sources.payloads import detail_payloads


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table '<root>/<name>.parquet' (a file or a directory of parts) with its declared schema."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))


class Tables:
    """Lazy accessor for the tables under one root folder, or their latest version in a store."""

    def __init__(self, spark: SparkSession, root: str, store=None):
        self.spark = spark
        self.root = root
        self.store = store

    @cached_property
    def details(self) -> DataFrame:
        """Detail payloads without redelivered copies, which are looked for once."""
        return detail_payloads(self.payloads)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.ALL_TABLES:
            latest = self.store.latest() if self.store is not None else None
            if latest is not None and name in latest["tables"]:
                return self.store.read(name)
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
