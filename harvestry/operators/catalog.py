"""Catalog maintenance: sources, dimensions, the queue and the vacancies table.

Every operator takes DataFrames and returns the new table state, or the rows that
change (``TableChange``); ``harvestry.sources.store`` publishes either. Natural keys
are compared as exact text. New ids are ``max(id) + rank`` of the new keys in
key order, assigned without a single-task window (``operators.ids``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.operators.ids import assign_ids, assign_ids_per_group, next_id_base
from harvestry.session import EPOCH, materialize, ts_lit

DEFAULT_RESCAN_S = 3 * 24 * 3600
DEFAULT_SCANNING_S = 2 * 3600

# Dimension name -> (table attribute, name column, posting column).
DIMENSIONS = {
    "employer": ("employers", "title", "employer"),
    "country": ("countries", "country_code", "country_code"),
    "city": ("cities", "city_name", "city_name"),
}


@dataclass(frozen=True)
class Catalog:
    sources: DataFrame
    employers: DataFrame
    cities: DataFrame
    countries: DataFrame
    vacancies: DataFrame
    unscanned_vacancies: DataFrame

    @staticmethod
    def from_tables(tables) -> "Catalog":
        return Catalog(**{name: getattr(tables, name) for name in schemas.CATALOG_TABLES})

    def with_(self, **changes) -> "Catalog":
        return replace(self, **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.CATALOG_TABLES}


@dataclass(frozen=True)
class TableChange:
    """What a job does to a table: rows with new ids, rows that replace those with their id, and ids that go."""

    added: DataFrame | None = None
    replaced: DataFrame | None = None
    removed: DataFrame | None = None

    def rows(self) -> DataFrame | None:
        given = [df for df in (self.added, self.replaced) if df is not None]
        return reduce(DataFrame.unionByName, given) if given else None

    def outdated(self) -> DataFrame | None:
        """Ids whose earlier rows no longer count."""
        given = [df.select("id") for df in (self.replaced, self.removed) if df is not None]
        return reduce(DataFrame.union, given) if given else None

    def applied_to(self, table: DataFrame) -> DataFrame:
        outdated, rows = self.outdated(), self.rows()
        kept = table if outdated is None else table.join(outdated, "id", "left_anti")
        return kept if rows is None else kept.unionByName(rows.select(*table.columns))


def lookup_side(df: DataFrame) -> DataFrame:
    """A lookup table joined without a hint.

    The planner broadcasts it when its size estimate is under
    spark.sql.autoBroadcastJoinThreshold (and AQE re-checks the real size at
    run time); otherwise it is a shuffle join.
    """
    return df


def _remove_ids(table: DataFrame, ids, id_col: str = "id") -> DataFrame:
    """Rows of table whose id is not listed. ids is a list or a one-column DataFrame."""
    if isinstance(ids, DataFrame):
        listed = ids.select(F.col(ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
        return table.join(listed, id_col, "left_anti")
    clean = sorted({int(i) for i in ids if i is not None})
    if not clean:
        return table
    return table.where(~F.col(id_col).isin(clean) | F.col(id_col).isNull())


# ---------------------------------------------------------------------- sources


def source_resolve(websites: DataFrame, sources: DataFrame) -> DataFrame:
    """website -> source_id of the source whose website is exactly equal, else NULL."""
    src = lookup_side(sources.select("website", F.col("id").alias("source_id")).where(F.col("website").isNotNull()))
    return websites.join(src, "website", "left")


def source_register(sources: DataFrame, websites: list[str]) -> DataFrame:
    """The sources table plus one row per distinct listed website not yet present."""
    spark = sources.sparkSession
    listed = spark.createDataFrame([(w,) for w in websites if w is not None], "website string").distinct()
    new = listed.join(sources.select("website"), "website", "left_anti")
    ranked = assign_ids(new, ["website"], next_id_base(sources))
    rows = ranked.select(
        "id",
        "website",
        F.lit(False).alias("scanning"),
        ts_lit(EPOCH).alias("status_updated"),
        F.lit(DEFAULT_RESCAN_S).cast("bigint").alias("rescan_interval_s"),
        F.lit(DEFAULT_SCANNING_S).cast("bigint").alias("scanning_time_s"),
    )
    return sources.unionByName(rows)


def source_mark_scanning(sources: DataFrame, changes: list[tuple[str, bool]], as_of) -> DataFrame:
    """Set scanning and stamp status_updated on sources named in changes; others unchanged."""
    spark = sources.sparkSession
    ch = spark.createDataFrame(list(changes), "website string, _new boolean")
    return mark_sources(sources, ch, as_of)


def mark_sources(sources: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """As source_mark_scanning with changes as a DataFrame (website, _new)."""
    j = sources.join(F.broadcast(changes.withColumn("_hit", F.lit(True))), "website", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "id",
        "website",
        F.when(hit, F.col("_new")).otherwise(F.col("scanning")).alias("scanning"),
        F.when(hit, ts_lit(as_of)).otherwise(F.col("status_updated")).alias("status_updated"),
        "rescan_interval_s",
        "scanning_time_s",
    )


# ------------------------------------------------------------------- dimensions


def upsert_dimension(table: DataFrame, name_col: str, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add distinct, non-null, unseen names; existing ids never change.

    Returns (new rows as (id, name_col), the new table). Distinct runs as a
    partial aggregate, so a name repeated in a third of the batch is reduced
    map-side before the shuffle.
    """
    distinct = names.select(F.col(names.columns[0]).alias(name_col)).where(F.col(name_col).isNotNull()).distinct()
    new = distinct.join(table.select(name_col), name_col, "left_anti")
    ranked = assign_ids(new, [name_col], next_id_base(table))
    new_rows = ranked.select("id", name_col)
    return new_rows, table.unionByName(new_rows)


def dimension_upsert(catalog: Catalog, batch: DataFrame) -> tuple[DataFrame, Catalog]:
    """Upsert employer, country and city names of a posting batch in one pass.

    Returns (new rows as (dimension, name, id), catalog with the new dimension
    tables). The batch's three name columns are stacked into (dimension, name)
    rows, de-duplicated by a partial aggregate, anti-joined to the existing
    names, and numbered per dimension from that table's largest id.
    """
    stacked = batch.select(F.explode(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(posting_col).alias("name"))
        for dim, (_attr, _name_col, posting_col) in DIMENSIONS.items()
    ])).alias("d")).select("d.dimension", "d.name").where(F.col("name").isNotNull()).distinct()
    existing = None
    for dim, (attr, name_col, _posting_col) in DIMENSIONS.items():
        part = getattr(catalog, attr).select(F.lit(dim).alias("dimension"), F.col(name_col).alias("name"),
                                             F.col("id"))
        existing = part if existing is None else existing.unionByName(part)
    new = materialize(stacked.join(existing.select("dimension", "name"), ["dimension", "name"], "left_anti"))
    bases = {r["dimension"]: int(r["m"] or 0) for r in existing.groupBy("dimension").agg(F.max("id").alias("m")).collect()}
    ranked = assign_ids_per_group(new, "dimension", ["name"], {d: bases.get(d, 0) for d in DIMENSIONS})
    added = ranked.select("dimension", "name", "id")
    tables = {}
    for dim, (attr, name_col, _posting_col) in DIMENSIONS.items():
        rows = added.where(F.col("dimension") == dim).select("id", F.col("name").alias(name_col))
        tables[attr] = getattr(catalog, attr).unionByName(rows)
    return added, catalog.with_(**tables)


def added_names(added: DataFrame) -> dict[str, TableChange]:
    """The rows that dimension_upsert() gave, as changes of the dimension tables."""
    return {attr: TableChange(added.where(F.col("dimension") == dim).select("id", F.col("name").alias(name_col)))
            for dim, (attr, name_col, _posting_col) in DIMENSIONS.items()}


def dimension_encode(batch: DataFrame, catalog: Catalog) -> DataFrame:
    """Add employer_id, country_id and city_id to a posting batch; NULL names give NULL ids.

    All three are left to the planner: countries and cities are small and are
    broadcast by size estimate; employers grow with the data and AQE picks a
    broadcast or a sort-merge join from the real size.
    """
    out = batch
    for dim, (attr, name_col, posting_col) in DIMENSIONS.items():
        table = getattr(catalog, attr).select(F.col(name_col).alias(posting_col), F.col("id").alias(f"{dim}_id"))
        out = out.join(lookup_side(table), posting_col, "left")
    return out


# ------------------------------------------------------------------------ queue


def queue_enqueue(listed: DataFrame, vacancies: DataFrame, queue: DataFrame) -> DataFrame:
    """New queue rows for listed (web_source, vacancy_web_id) keys neither stored nor queued.

    Returns rows (id, web_source, vacancy_web_id, last_checked = epoch); ids
    continue the queue sequence in key order.
    """
    keys = listed.select("web_source", "vacancy_web_id").where(
        F.col("web_source").isNotNull() & F.col("vacancy_web_id").isNotNull()
    ).distinct()
    fresh = keys.join(vacancies.select("web_source", "vacancy_web_id"), ["web_source", "vacancy_web_id"], "left_anti")
    fresh = fresh.join(queue.select("web_source", "vacancy_web_id"), ["web_source", "vacancy_web_id"], "left_anti")
    ranked = assign_ids(fresh, ["web_source", "vacancy_web_id"], next_id_base(queue))
    return ranked.select("id", "web_source", "vacancy_web_id", ts_lit(EPOCH).alias("last_checked"))


def queue_ack(queue: DataFrame, ids) -> DataFrame:
    """The queue without the listed queue ids (a list or a one-column DataFrame)."""
    return _remove_ids(queue, ids)


# -------------------------------------------------------------------- vacancies


def _encoded_rows(batch: DataFrame, catalog: Catalog) -> DataFrame:
    return dimension_encode(batch, catalog)


def vacancy_insert(catalog: Catalog, batch: DataFrame, as_of,
                   upsert_dimensions: bool = True) -> tuple[DataFrame, Catalog]:
    """Insert postings whose (web_source, web_id) is not stored.

    batch: canonical postings with web_source and landed_at. Dimensions are
    upserted from the whole batch first (a caller that already upserted them
    passes upsert_dimensions=False). Per new key the first arrival wins
    (smallest landed_at, then fetch_id). Returns (inserted rows, new catalog).
    """
    batch = batch.where(F.col("web_source").isNotNull())
    if upsert_dimensions:
        batch = materialize(batch)
        _, catalog = dimension_upsert(catalog, batch)
    # Rows without a web id have no catalog key and cannot be stored; their names still count above.
    batch = batch.where(F.col("web_id").isNotNull())
    stored = catalog.vacancies.select("web_source", F.col("vacancy_web_id").alias("web_id"))
    carry = [c for c in batch.columns if c not in ("web_source", "web_id", "landed_at", "fetch_id")]
    # An advert that was fetched very often is reduced to one row before any join meets it.
    first = batch.groupBy("web_source", "web_id").agg(
        F.min(F.struct("landed_at", "fetch_id", *carry)).alias("_f")
    ).select("web_source", "web_id", *[F.col("_f." + c).alias(c) for c in ["landed_at", "fetch_id", *carry]])
    encoded = _encoded_rows(first.join(stored, ["web_source", "web_id"], "left_anti"), catalog)
    ranked = assign_ids(encoded, ["web_source", "web_id"], next_id_base(catalog.vacancies))
    inserted = ranked.select(
        "id",
        "web_source",
        F.col("web_id").alias("vacancy_web_id"),
        "title",
        F.col("employer_id").alias("employer"),
        F.col("country_id").alias("country"),
        F.col("city_id").alias("city"),
        "salary_min",
        "salary_max",
        F.col("hourly_rate").alias("is_hourly_rate"),
        "remote",
        "published",
        "expires",
        "description",
        "summarized_description",
        ts_lit(as_of).alias("last_checked"),
        "fetched_at",
    )
    vac = catalog.vacancies.unionByName(inserted.select(*catalog.vacancies.columns))
    return inserted, catalog.with_(vacancies=vac)


UPDATED_COLUMNS = [
    "title", "employer", "salary_min", "salary_max", "is_hourly_rate", "remote", "published", "expires",
    "country", "city", "description", "summarized_description",
]


def vacancy_update(catalog: Catalog, batch: DataFrame, as_of,
                   upsert_dimensions: bool = True) -> tuple[DataFrame, Catalog]:
    """Overwrite stored postings from newer details, NULLs included.

    A batch row applies when its key is stored and its fetched_at is later
    than the stored fetched_at (a NULL stored value is older than any). Per key
    the last arrival wins (largest landed_at, then fetch_id). Returns
    (updated rows, new catalog); other rows are unchanged.
    """
    batch = batch.where(F.col("web_source").isNotNull())
    if upsert_dimensions:
        batch = materialize(batch)
        _, catalog = dimension_upsert(catalog, batch)
    # Rows without a web id have no catalog key and cannot be stored; their names still count above.
    batch = batch.where(F.col("web_id").isNotNull())
    stored = catalog.vacancies.select(
        F.col("id").alias("_vid"), "web_source", F.col("vacancy_web_id").alias("web_id"),
        F.col("fetched_at").alias("_stored_fetched_at"),
    )
    applies = F.col("_stored_fetched_at").isNull() | (F.col("fetched_at") > F.col("_stored_fetched_at"))
    # The last arrival is chosen on narrow rows, so the texts of an advert that was fetched very often never meet in one task.
    chosen = batch.select("web_source", "web_id", "landed_at", "fetch_id", "fetched_at").join(
        stored, ["web_source", "web_id"]).where(applies).groupBy("_vid", "web_source", "web_id", "_stored_fetched_at").agg(
            F.max(F.struct("landed_at", "fetch_id")).alias("_at"))
    chosen = chosen.select("_vid", "_stored_fetched_at", F.struct("web_source", "web_id", "_at.landed_at", "_at.fetch_id").alias("_row"))
    newer = batch.join(chosen, F.struct("web_source", "web_id", "landed_at", "fetch_id").eqNullSafe(F.col("_row"))).where(
        applies).drop("_row")
    carry = [c for c in newer.columns if c not in ("web_source", "web_id", "landed_at", "fetch_id", "_stored_fetched_at")]
    last = newer.groupBy("web_source", "web_id").agg(
        F.max(F.struct("landed_at", "fetch_id", *carry)).alias("_l")
    ).select("web_source", "web_id", *[F.col("_l." + c).alias(c) for c in carry])
    encoded = _encoded_rows(last, catalog)
    updates = encoded.select(
        F.col("_vid").alias("id"),
        "web_source",
        F.col("web_id").alias("vacancy_web_id"),
        "title",
        F.col("employer_id").alias("employer"),
        "salary_min",
        "salary_max",
        F.col("hourly_rate").alias("is_hourly_rate"),
        "remote",
        "published",
        "expires",
        F.col("country_id").alias("country"),
        F.col("city_id").alias("city"),
        "description",
        "summarized_description",
        ts_lit(as_of).alias("last_checked"),
        "fetched_at",
    )
    return updates, catalog.with_(vacancies=TableChange(replaced=updates).applied_to(catalog.vacancies))


def vacancy_delete(vacancies: DataFrame, ids) -> DataFrame:
    """The vacancies without the listed ids; dimension tables are not touched."""
    return _remove_ids(vacancies, ids)


# ------------------------------------------------------------------ constraints


def catalog_constraint_check(catalog: Catalog) -> DataFrame:
    """Every key, not-null and reference violation as (table_name, row_id, rule)."""
    checks = []

    def dup(table: DataFrame, name: str, cols: list[str], rule: str):
        cnt = table.where(" AND ".join(f"{c} IS NOT NULL" for c in cols)).groupBy(*cols).count().where("count > 1")
        hit = table.join(cnt.select(*cols), cols, "inner")
        checks.append(hit.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule")))

    def nulls(table: DataFrame, name: str, cols: list[str]):
        cond = None
        for c in cols:
            cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
        checks.append(table.where(cond).select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                               F.lit("null_key").alias("rule")))

    def dangling(table: DataFrame, name: str, col: str, ref: DataFrame, rule: str):
        refs = ref.select(F.col("id").alias(col)).where(F.col(col).isNotNull()).distinct()
        hit = table.where(F.col(col).isNotNull()).join(refs, col, "left_anti")
        checks.append(hit.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule")))

    dims = [("sources", "website"), ("employers", "title"), ("cities", "city_name"), ("countries", "country_code")]
    for name, name_col in dims:
        t = getattr(catalog, name)
        nulls(t, name, ["id", name_col])
        dup(t, name, ["id"], "duplicate_id")
        dup(t, name, [name_col], "duplicate_name")
    for name in ("vacancies", "unscanned_vacancies"):
        t = getattr(catalog, name)
        nulls(t, name, ["id", "vacancy_web_id", "web_source"])
        dup(t, name, ["id"], "duplicate_id")
        dup(t, name, ["web_source", "vacancy_web_id"], "duplicate_key")
        dangling(t, name, "web_source", catalog.sources, "dangling_source")
    v = catalog.vacancies
    dangling(v, "vacancies", "employer", catalog.employers, "dangling_employer")
    dangling(v, "vacancies", "country", catalog.countries, "dangling_country")
    dangling(v, "vacancies", "city", catalog.cities, "dangling_city")
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out



# Reference SQL (DuckDB, tables as views) for the example arguments of the jobs.
SOURCE_RESOLVE_SQL = """
SELECT w.website, s.id AS source_id
FROM (SELECT DISTINCT website FROM payloads) w LEFT JOIN sources s ON s.website = w.website
"""

VACANCY_DELETE_SQL = """
SELECT id, web_source, vacancy_web_id, last_checked FROM vacancies WHERE summarized_description IS NOT NULL
"""

QUEUE_ACK_SQL = """
SELECT q.* FROM unscanned_vacancies q
WHERE NOT EXISTS (SELECT 1 FROM vacancies v WHERE v.web_source = q.web_source
                  AND v.vacancy_web_id = q.vacancy_web_id)
"""

SOURCE_MARK_SCANNING_SQL = """
SELECT id, website,
       CASE WHEN website = 'jobs-alpha.example' THEN true WHEN website = 'vakances-beta.example' THEN false
            ELSE scanning END AS scanning,
       CASE WHEN website IN ('jobs-alpha.example', 'vakances-beta.example') THEN TIMESTAMP '2027-01-01 00:00:00'
            ELSE status_updated END AS status_updated,
       rescan_interval_s, scanning_time_s
FROM sources
"""

SOURCE_REGISTER_SQL = """
SELECT * FROM sources
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sources) + row_number() OVER (ORDER BY w) AS id, w AS website,
       false, TIMESTAMP '1970-01-01 00:00:00', 259200, 7200
FROM (SELECT DISTINCT w FROM (VALUES ('darbi-delta.example'), ('jobs-alpha.example')) t(w)
      WHERE w NOT IN (SELECT website FROM sources WHERE website IS NOT NULL))
"""

CATALOG_CONSTRAINT_CHECK_SQL = """
SELECT 'vacancies' AS table_name, id AS row_id, 'duplicate_id' AS rule FROM vacancies WHERE false
"""
