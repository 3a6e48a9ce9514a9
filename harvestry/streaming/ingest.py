"""Structured Streaming: keep the catalog current as payload files land.

The stream reads payload files with the fixed payload schema and applies each
micro-batch inside ``foreachBatch``. All state lives in tables of a
``CatalogStore`` (the catalog, the pages of listing scans not yet complete,
the ids of completed scans and the postings of adverts not listed yet), never
in stream-level state: a stream-level
dropDuplicates would remember failed ids for ever and block rediscovery.
A micro-batch writes only the rows that it adds, replaces or removes.

Each micro-batch is published as one store version under its batch id; a
batch id that is already published is skipped, so a replayed micro-batch
after a failure changes nothing, and a restart from the checkpoint resumes
with the next unseen files. Every merge is idempotent (latest by
(fetched_at, fetch_id), anti joins on natural keys), so redelivered rows that
arrive in a later batch change nothing either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry import schemas
from harvestry.functions.tagging import Taxonomy
from harvestry.operators import catalog as cat
from harvestry.operators.catalog import Catalog, TableChange, lookup_side
from harvestry.operators.normalize import judge_and_normalize
from harvestry.plans.cycles import listed_ids
from harvestry.session import EPOCH, materialize
from harvestry.sources.payloads import latest_by
from harvestry.sources.store import CatalogStore

PAGES = "listing_pages"
DONE_SCANS = "completed_scans"
WAITING = "waiting_postings"

# Accepted postings of adverts that no scan has listed yet: the canonical posting plus its source and arrival.
WAITING_SCHEMA = T.StructType(
    [T.StructField("web_source", T.LongType())] + list(schemas.POSTING.fields)
    + [T.StructField("landed_at", T.TimestampNTZType())]
)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether path is one file, in whatever storage Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def payload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of payload rows with the fixed payload schema.

    path is a folder that receives payload files, or a single Parquet file.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path)
        # A single file is read through a one-file glob rooted at its folder.
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)


def seed_store(store: CatalogStore, catalog: Catalog) -> None:
    """Publish the starting catalog (and empty stream state) as the first version."""
    spark = store.spark
    if store.latest() is not None:
        return
    empty_pages = spark.createDataFrame([], schemas.PAYLOADS)
    empty_waiting = spark.createDataFrame([], WAITING_SCHEMA)
    empty_done = spark.createDataFrame([], "website string, scan_id bigint")
    store.publish({**catalog.as_dict(), PAGES: empty_pages, DONE_SCANS: empty_done, WAITING: empty_waiting},
                  batch_id="seed")


def _listing_state(store: CatalogStore, batch: DataFrame, sources: DataFrame):
    """Listing ids of this batch and what it does to the listing state.

    State holds only the pages of scans that are not complete yet, plus the
    ids of completed scans; a page of a completed scan that lands later is
    dropped. So each batch judges the open scans only, not every page ever seen.
    Returns (ids of good scans completed now, open pages, ids of the scans completed now).
    """
    done = store.read(DONE_SCANS)
    listing = batch.where(F.col("kind") == "listing").join(done, ["website", "scan_id"], "left_anti")
    pages = materialize(store.read(PAGES).unionByName(listing.select(*store.read(PAGES).columns))
                        .dropDuplicates(["fetch_id"]))
    ids, scans = listed_ids(pages, sources, as_of=None)
    completed = scans.where("complete").select("website", "scan_id")
    open_pages = pages.join(completed, ["website", "scan_id"], "left_anti")
    return ids, open_pages, completed


def apply_discovery_batch(store: CatalogStore, batch: DataFrame, batch_id) -> None:
    """Queue ids of scans that are complete and good after this batch's listing pages."""
    if store.is_published(str(batch_id)):
        return
    catalog = store.catalog()
    ids, pages, completed = _listing_state(store, batch, catalog.sources)
    new_rows = cat.queue_enqueue(ids, catalog.vacancies, catalog.unscanned_vacancies)
    store.publish({PAGES: pages}, str(batch_id), {
        "unscanned_vacancies": TableChange(added=new_rows), DONE_SCANS: TableChange(added=completed)})


def apply_ingest_batch(store: CatalogStore, batch: DataFrame, batch_id, attachments: DataFrame, ocr_text: DataFrame,
                       taxonomy: Taxonomy) -> None:
    """Apply one micro-batch: queue listed ids, insert queued adverts, overwrite stored ones from newer details.

    Only adverts that the batch lists or brings a detail of can change. A detail that arrives
    before its advert is listed waits in a table of its own, so the outcome does not
    depend on how rows were split into batches or in which order they arrived.
    """
    if store.is_published(str(batch_id)):
        return
    catalog, key = store.catalog(), ["web_source", "web_id"]
    src = lookup_side(catalog.sources.select(F.col("id").alias("web_source"), "website"))

    # Listings: open scans are judged over every page of theirs seen so far.
    ids, pages, completed = _listing_state(store, batch, catalog.sources)
    listed = materialize(cat.queue_enqueue(ids, catalog.vacancies, catalog.unscanned_vacancies))

    # Details: judge and normalise this batch; with those that waited, the newest per advert counts.
    details = batch.where(F.col("kind") == "detail").dropDuplicates(["fetch_id"])
    verdicts, accepted = judge_and_normalize(details, attachments, ocr_text, taxonomy)
    waiting = store.read(WAITING)
    accepted = accepted.where(F.col("web_id").isNotNull()).join(src, "website").select(*waiting.columns)
    touched = accepted.select(*key).unionByName(_keys(listed)).distinct()
    newest = materialize(latest_by(waiting.join(touched, key, "left_semi").unionByName(accepted), key,
                                   ["fetched_at", "fetch_id"], [c for c in waiting.columns if c not in key]))
    as_of = _batch_as_of(newest)

    # Insert queued keys that are not stored yet and overwrite stored keys from
    # later details; dimensions are upserted once from both.
    stored = _keys(catalog.vacancies)
    inserts = newest.join(_keys(catalog.unscanned_vacancies).unionByName(_keys(listed)), key, "left_semi")
    updates = newest.join(stored, key, "left_semi")
    names, catalog = cat.dimension_upsert(catalog, inserts.unionByName(updates))
    inserted = materialize(cat.vacancy_insert(catalog, inserts, as_of, upsert_dimensions=False)[0])
    updated = materialize(cat.vacancy_update(catalog, updates, as_of, upsert_dimensions=False)[0])

    stored, queue_key = stored.unionByName(_keys(inserted)), ["web_source", "vacancy_web_id"]
    processed = catalog.unscanned_vacancies.join(stored.withColumnRenamed("web_id", "vacancy_web_id"), queue_key, "left_semi")
    rejects = verdicts.where(~F.col("accepted")).withColumn("batch_id", F.lit(str(batch_id)))
    rejects.write.mode("overwrite").parquet(f"{store.root}/quarantine/batch_id={batch_id}")
    store.publish({PAGES: pages}, str(batch_id), {
        "vacancies": TableChange(added=inserted, replaced=updated.select(*catalog.vacancies.columns)),
        "unscanned_vacancies": TableChange(added=listed.join(inserted, queue_key, "left_anti"), removed=processed),
        WAITING: TableChange(added=newest.join(stored, key, "left_anti")),
        DONE_SCANS: TableChange(added=completed),
        **cat.added_names(names),
    })


def _keys(rows: DataFrame) -> DataFrame:
    """The adverts of queue rows or vacancies, named as in postings."""
    return rows.select("web_source", F.col("vacancy_web_id").alias("web_id"))


def _batch_as_of(rows: DataFrame):
    """as_of of a micro-batch: the largest fetched_at of its postings, so a replay stamps the same time."""
    value = rows.agg(F.max("fetched_at")).collect()[0][0]
    return value if value is not None else EPOCH


def run_stream_ingest(spark: SparkSession, payload_path: str, store: CatalogStore, attachments: DataFrame,
                      ocr_text: DataFrame, taxonomy: Taxonomy, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream until every landed file is processed (availableNow trigger)."""
    stream = payload_stream(spark, payload_path, max_files_per_trigger)

    def apply(df: DataFrame, batch_id: int) -> None:
        apply_ingest_batch(store, df, batch_id, attachments, ocr_text, taxonomy)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    q.awaitTermination()


def run_stream_discovery(spark: SparkSession, payload_path: str, store: CatalogStore, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Run the listing stream until every landed file is processed."""
    stream = payload_stream(spark, payload_path, max_files_per_trigger).where(F.col("kind") == "listing")

    def apply(df: DataFrame, batch_id: int) -> None:
        apply_discovery_batch(store, df, batch_id)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    q.awaitTermination()


def catalog_view(catalog: Catalog) -> DataFrame:
    """The catalog keyed by (web_source, vacancy_web_id) with dimension names instead of ids."""
    v = catalog.vacancies
    emp = catalog.employers.select(F.col("id").alias("employer"), F.col("title").alias("_employer"))
    cty = catalog.countries.select(F.col("id").alias("country"), F.col("country_code"))
    cit = catalog.cities.select(F.col("id").alias("city"), F.col("city_name"))
    j = v.join(emp, "employer", "left").join(lookup_side(cty), "country", "left").join(
        lookup_side(cit), "city", "left")
    return j.select(
        "web_source", "vacancy_web_id", "title", F.col("_employer").alias("employer"), "country_code", "city_name",
        "salary_min", "salary_max", "is_hourly_rate", "remote", "published", "expires", "description", "fetched_at",
    )
