"""Versioned Parquet catalog: publish all six tables together, read them back with fixed schemas.

Plain Parquet has no transactions, so every publish writes what changed to a
new version folder and only then writes a small marker naming the version, its
batch id and where each table lives. A table may lie in several parts: a job that
changes a few rows writes these as one more part, with the ids whose earlier rows
no longer count, and a table that did not change keeps its place. Readers follow the newest
marker, so a half-written version is never seen, and a path that is being
read is never overwritten. A batch id that already has a marker is skipped,
which makes replays harmless. One writer is assumed.

Layout under the store root::

    v000001/<table>/...              table data (vacancies and the queue partitioned by web_source)
    v000001/<table>-outdated/...     ids whose rows in earlier parts are replaced or removed
    _published/v000001-*/part-*.json marker: version, batch_id, table -> paths, one a line

The folder of a marker has a name of its own, so one left over by an interrupted
publish does not stand in the way of the next.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.operators.catalog import Catalog, TableChange

PARTITIONED = {"vacancies": "web_source", "unscanned_vacancies": "web_source"}
# A table in this many parts is written anew as one at its next change.
MOST_PARTS = 16


def write_table(df: DataFrame, path: str, name: str) -> None:
    writer = df.write.mode("errorifexists")
    if name in PARTITIONED:
        writer = writer.partitionBy(PARTITIONED[name])
    writer.parquet(path)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order."""
    schema = schemas.CATALOG_TABLES.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class CatalogStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Markers are read once per store object and kept current by publish();
        # with a single writer no other process adds markers meanwhile.
        self._cache: list[dict] | None = None

    @property
    def _markers(self) -> str:
        return f"{self.root}/_published"

    def markers(self) -> list[dict]:
        """All published markers, oldest first (a handful of small JSON rows)."""
        if self._cache is None:
            self._cache = self._read_markers()
        return list(self._cache)

    def _read_markers(self) -> list[dict]:
        try:
            df = self.spark.read.schema(
                "version long, batch_id string, tables map<string,string>"
            ).json(f"{self._markers}/*")
            rows = df.collect()
        except Exception as exc:  # no marker folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r.asDict() for r in rows), key=lambda r: r["version"])

    def latest(self) -> dict | None:
        m = self.markers()
        return m[-1] if m else None

    def is_published(self, batch_id: str) -> bool:
        return any(m["batch_id"] == str(batch_id) for m in self.markers())

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of a version, by default the latest."""
        marker = self.latest() if version is None else next((m for m in self.markers() if m["version"] == version), None)
        if marker is None or name not in marker["tables"]:
            raise KeyError(f"no published version of {name}")
        return self._read_parts(name, marker["tables"][name])

    def _read_parts(self, name: str, paths: str) -> DataFrame:
        """The parts of a table, one a line, without rows that a later part outdates."""
        parts, outdated = [], []
        for number, line in enumerate(paths.split("\n")):
            path, _, ids = line.partition("\t")
            if path:
                parts.append(read_table_at(self.spark, path, name).withColumn("_part", F.lit(number)))
            if ids:
                outdated.append(self.spark.read.schema("id long").parquet(ids).withColumn("_until", F.lit(number)))
        rows = reduce(DataFrame.unionByName, parts)
        if outdated:
            last = reduce(DataFrame.union, outdated).groupBy("id").agg(F.max("_until").alias("_until"))
            rows = rows.join(last, "id", "left").where("_until IS NULL OR _until <= _part").drop("_until")
        return rows.select(*parts[0].columns).drop("_part")

    def catalog(self, version: int | None = None) -> Catalog:
        return Catalog(**{name: self.read(name, version) for name in schemas.CATALOG_TABLES})

    def adopt(self, paths: dict[str, str]) -> None:
        """Begin an empty store with tables that lie elsewhere; they are read there and never written."""
        if self.latest() is None:
            self._mark(0, "adopted", paths)

    def publish(self, tables: dict[str, DataFrame], batch_id, changes: dict[str, TableChange] | None = None) -> int | None:
        """Write the given tables as a new version and publish it with the unchanged ones.

        Of the tables in changes, only the rows that change are written, beside the ones
        published before. Returns the new version, or None when batch_id was already published.
        """
        previous = self.latest()
        if self.is_published(batch_id):
            return None
        version = 1 if previous is None else previous["version"] + 1
        paths = dict(previous["tables"]) if previous else {}
        folder = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            path = f"{folder}/{name}"
            write_table(df, path, name)
            paths[name] = path
        for name, change in (changes or {}).items():
            paths[name] = self._write_change(f"{folder}/{name}", name, change, paths.get(name))
        self._mark(version, str(batch_id), paths)
        return version

    def _write_change(self, path: str, name: str, change: TableChange, before: str | None) -> str:
        """Write a change as one more part of the table that lies at before; returns where the table lies now."""
        rows, outdated = change.rows(), change.outdated()
        if before is None:
            write_table(rows, path, name)
            return path
        if before.count("\n") + 1 >= MOST_PARTS:
            write_table(change.applied_to(self._read_parts(name, before)), path, name)
            return path
        if rows is not None:
            write_table(rows, path, name)
        if outdated is not None:
            outdated.write.parquet(f"{path}-outdated")
        return f"{before}\n{path if rows is not None else ''}" + (f"\t{path}-outdated" if outdated is not None else "")

    def _mark(self, version: int, batch_id: str, paths: dict[str, str]) -> None:
        marker = self.spark.createDataFrame(
            [(version, batch_id, paths)], "version long, batch_id string, tables map<string,string>"
        )
        known = self.markers()
        marker.coalesce(1).write.mode("errorifexists").json(f"{self._markers}/v{version:06d}-{uuid.uuid4().hex[:8]}")
        self._cache = [*known, {"version": version, "batch_id": batch_id, "tables": paths}]

    def publish_catalog(self, catalog: Catalog, batch_id, extra: dict[str, DataFrame] | None = None) -> int | None:
        return self.publish({**catalog.as_dict(), **(extra or {})}, batch_id)


def default_store_root(spark: SparkSession, name: str) -> str:
    """A fresh store folder under the session's checkpoint folder (shared by the cluster)."""
    from harvestry.session import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "catalog-stores", f"{name}-{uuid.uuid4().hex[:12]}")


def roundtrip(spark: SparkSession, catalog: Catalog, root: str) -> DataFrame:
    """Publish the six tables as one version, read them back and compare.

    One row per table: table_name, row_count, same_rows (multiset equality,
    NULL equal to NULL), key_unique.
    """
    store = CatalogStore(spark, root)
    store.publish_catalog(catalog, batch_id="roundtrip")
    natural = {"sources": ["website"], "employers": ["title"], "cities": ["city_name"], "countries": ["country_code"],
               "vacancies": ["web_source", "vacancy_web_id"], "unscanned_vacancies": ["web_source", "vacancy_web_id"]}
    out = []
    for name, original in catalog.as_dict().items():
        back = store.read(name)
        stats = back.agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("id").alias("ids"),
            F.countDistinct(*[F.col(c) for c in natural[name]]).alias("keys"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
        ).collect()[0]
        same = original.exceptAll(back).limit(1).count() == 0 and back.exceptAll(original).limit(1).count() == 0
        unique = stats["ids"] == stats["n"] and stats["keys"] == stats["n"] and stats["null_ids"] == 0
        out.append((name, int(stats["n"]), bool(same), bool(unique)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, same_rows boolean, key_unique boolean")
