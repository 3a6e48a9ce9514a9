"""Discovery, ingest and refresh one after another on a lasting catalog, pass after pass.

Each cycle starts from the catalog version that the one before it published, and
publishes its changes, the rejected payloads and a record of what it did together,
as one version named after the pass and the cycle. A cycle whose version exists is
not run again. So a pass that was cut off goes on where it stopped, and repeating
a pass adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.tagging import Taxonomy
from harvestry.operators.catalog import Catalog, TableChange
from harvestry.plans.cycles import CycleResult, discovery_cycle, ingest_cycle, refresh_cycle
from harvestry.session import ts_lit
from harvestry.sources.tables import Tables

CYCLES = ("discovery", "ingest", "refresh")
RECORD = "pass_outcomes"


def _version_name(at: dt.datetime, cycle: str) -> str:
    return f"pass {at.isoformat(sep=' ', timespec='microseconds')} {cycle}"


def _run(cycle: str, t: Tables, taxonomy: Taxonomy, at: dt.datetime) -> CycleResult:
    catalog = Catalog.from_tables(t)
    if cycle == "discovery":
        return discovery_cycle(catalog, t.payloads, at)
    run = ingest_cycle if cycle == "ingest" else refresh_cycle
    return run(catalog, t.payloads, t.attachments, t.ocr_text, taxonomy, at)


def harvest(t: Tables, taxonomy: Taxonomy, passes: Iterable[dt.datetime]) -> DataFrame:
    """Run the passes that t's store has not seen; passes are rising times, and a new one is later than those before.

    Returns, for the given passes, one row per advert that a cycle queued or claimed:
    pass_at, cycle, web_source, vacancy_web_id and outcome ('queued', or the cycle's own).
    """
    passes = list(passes)
    if any(b <= a for a, b in zip(passes, passes[1:])):
        raise ValueError("the times of passes must rise")
    for at in passes:
        for cycle in CYCLES:
            name = _version_name(at, cycle)
            if t.store.is_published(name):
                continue
            last = max((m["batch_id"] for m in t.store.markers() if m["batch_id"].startswith("pass ")), default="")
            if last > name and not last.startswith(_version_name(at, "")):
                raise ValueError(f"a pass at {at} comes before one that the store holds")
            result = _run(cycle, t, taxonomy, at)
            outcome = "outcome" if "outcome" in result.rows.columns else F.lit("queued").alias("outcome")
            record = result.rows.select(ts_lit(at).alias("pass_at"), F.lit(cycle).alias("cycle"), "web_source",
                                        "vacancy_web_id", outcome)
            t.store.publish(result.tables, name, {**result.changes, RECORD: TableChange(added=record)})
    return t.store.read(RECORD).where(F.col("pass_at").isin(passes))
