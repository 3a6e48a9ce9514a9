"""Ranked text search over stored postings, answered from a word index that is written once.

The index has one row per word and posting, in the order of the words, so that a search
reads only the parts of the files that hold its words. Postings are ranked by Okapi BM25.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import clean_text, name_key
from harvestry.session import ts_lit
from harvestry.sources.store import CatalogStore

WORDS = "word_index"
TOTALS = "word_index_totals"
# The usual constants of BM25: how fast repeats of a word lose weight, and how much the length of a text counts.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words(text: Column) -> Column:
    """The words of a text: cleaned, in lower case and composed Unicode form."""
    return F.filter(F.split(name_key(clean_text(text)), " "), lambda w: w != "")


def word_index(vacancies: DataFrame) -> DataFrame:
    """One row per word of each posting's title and description: word, id, times, length (the posting's words)."""
    text = F.concat_ws(" ", "title", "description")
    listed = vacancies.select("id", words(text).alias("words")).select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = listed.groupBy("word", "id", "length").agg(F.count("*").alias("times"))
    return counted.repartitionByRange("word", "id").sortWithinPartitions("word", "id").select("word", "id", "times", "length")


def keep_index(store: CatalogStore) -> None:
    """Write the index of the store's postings, unless the one there was made from the same postings.

    The totals are published last and name the postings they were made from, so an index
    whose writing was cut short is written again.
    """
    made_from = store.latest()["tables"]["vacancies"]
    if TOTALS in store.latest()["tables"] and store.read(TOTALS).where(F.col("made_from") == made_from).count():
        return
    version = store.latest()["version"]
    vacancies = store.read("vacancies")
    store.publish({WORDS: word_index(vacancies)}, f"{WORDS}-{version}")
    total = store.read(WORDS).agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    totals = store.spark.createDataFrame([(made_from, vacancies.count(), total)], "made_from string, postings long, words long")
    store.publish({TOTALS: totals}, f"{TOTALS}-{version}")


def text_search(store: CatalogStore, phrases: list[str], k: int, as_of: dt.datetime) -> DataFrame:
    """The k best open postings for each phrase, from the index that keep_index() wrote: phrase, rank, id, score.

    A posting needs only one of a phrase's words. Scores that agree to nine decimals go by the smaller id.
    """
    asked = store.spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    # The words of the phrases reach the scan as literals, so it skips the files and row groups of others.
    wanted = sorted({r.word for r in asked.collect()})
    hits = store.read(WORDS).where(F.col("word").isin(wanted))
    totals = store.read(TOTALS).first()
    mean_length = totals.words / totals.postings if totals.words else 1.0

    common = hits.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (totals.postings - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    # Both small sides have one row per word that was asked for.
    weighed = hits.join(F.broadcast(common), "word").join(F.broadcast(asked), "word").select("phrase", "id", weight.alias("weight"))
    scores = weighed.groupBy("phrase", "id").agg(F.sum("weight").alias("score")).where("score > 0")
    still_open = store.read("vacancies").where(F.col("expires") > ts_lit(as_of)).select("id")
    best = Window.partitionBy("phrase").orderBy(F.round("score", 9).desc(), "id")
    return scores.join(still_open, "id", "left_semi").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("phrase", "rank", "id", "score")
