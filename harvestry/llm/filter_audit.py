"""How document filters interact: what each removes in every order, and what it costs.

Each filter has a table of the rows that fail it. Filter by filter, a left-semi join with
this table finds the rows that fail and a left-anti join those that pass, so that in the
end every row lies with the rows that fail the same filters. What a filter removes after
others is all that it fails and none of them does; this depends on which filters came
before, not on their order, so all orders are put together from these groups' counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.storage import stored

ROW = ["id", "digest"]
NO_ID = -(1 << 63)
SPACE = r"[\x20\x09-\x0D]+"


def text_rules() -> dict[str, Column]:
    """Rules on a column text, true where a text fails: short, repetitive, shouting, or with symbols of markup and code."""
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def _failing(docs: DataFrame, rules: dict[str, Column], copies: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All rows as (id, digest, part), and for each filter a table of those that fail.

    Rows are told apart by doc_id and text. The filter named copies fails texts that a
    smaller doc_id has too: all but the first of each text. These are found by their ids,
    so that no group of copies meets in one task.
    """
    facts = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("digest"),
        F.xxhash64(F.lit(1), "text").alias("second"), "part",
        F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()])).alias("fails")), "filter-facts")
    named = facts.where(F.col("id") != NO_ID)
    first = named.groupBy("digest", "second").agg(F.min("id").alias("id"))
    later = named.join(first, ["id", "digest", "second"], "left_anti").select(*ROW, F.lit(copies).alias("filter"))
    failures = stored(facts.select(*ROW, F.explode("fails").alias("filter")).unionByName(later), "failing-rows")
    return facts.select(*ROW, "part"), {name: failures.where(F.col("filter") == name).select(*ROW) for name in [*rules, copies]}


def filter_interactions(docs: DataFrame, labels: DataFrame, rules: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """What every filter does at its place in every order of all filters, for each source.

    docs has doc_id, text and source; labels has doc_id, quality and toxic. rules name
    filters with one letter each and are columns over text, by default text_rules(); one
    more filter fails repeated texts. A null text or source is empty, a document without
    doc_id is never a copy and has no labels, and repeated rows count each. Without
    documents the result is empty.

    Returns part (the source), filter_order, step (from 1), and the numbers of documents
    that are kept after the step, removed in it, redundant (failing, but removed before),
    failing this filter only (unique_fails), and removed though labelled good (good_lost)
    or as toxic (toxic_lost); shapley is what the filter removes, summed over all orders.
    """
    every, failing = _failing(docs, rules or text_rules(), copies)
    names, n = list(failing), len(failing)
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = every.join(marks, "id", "left").na.fill(0, ["good", "toxic"]).withColumn("failed", F.lit(0))
    for i, name in enumerate(names):
        fails = rows.join(failing[name], ROW, "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        rows = stored(fails.unionByName(rows.join(failing[name], ROW, "left_anti")), f"rows-after-{i + 1}-filters")
    groups = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    # Every filter after every set of others, as bits.
    bit = F.col("filter")
    after = (groups.withColumn("filter", F.explode(F.array(*[F.lit(1 << i) for i in range(n)])))
             .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1)))).where(F.col("before").bitwiseAND(bit) == 0))
    fails, reached = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda count, condition: F.sum(F.when(condition, F.col(count)).otherwise(0))
    effects = after.groupBy("part", "filter", "before").agg(
        total("n", reached & ~fails).alias("kept"), total("n", reached & fails).alias("removed"),
        total("n", fails & ~reached).alias("redundant"), total("n", F.col("failed") == bit).alias("unique_fails"),
        total("good", reached & fails).alias("good_lost"), total("toxic", reached & fails).alias("toxic_lost"))
    orders_with = F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)])
    share = F.sum(F.col("removed") * F.get(orders_with, F.bit_count("before"))).over(Window.partitionBy("part", "filter"))
    steps = docs.sparkSession.createDataFrame(
        [("".join(names[i] for i in order), step + 1, 1 << order[step], sum(1 << i for i in order[:step]))
         for order in permutations(range(n)) for step in range(n)], "filter_order string, step int, filter int, before int")
    return effects.withColumn("shapley", share).join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
