"""Each corpus operator applied to its whole table, as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import bpe
from harvestry.llm.filter_audit import filter_interactions
from harvestry.llm.jaccard import near_duplicates
from harvestry.llm.language_id import identify_languages, language_dictionaries
from harvestry.llm.markov import score_texts
from harvestry.llm.mixing import mix_sources
from harvestry.llm.quality import score_quality, train_quality
from harvestry.llm.repeats import repeated_spans, without_repeats
from harvestry.llm.ring_shards import ring_shards
from harvestry.llm.top_k import top_k
from harvestry.llm.vector_forest import near_vectors


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed split of documents into folds, by the checksum of the doc_id's text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    documents, pieces = mix_sources(_documents(spark, root))
    taken = pieces.groupBy("key").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    docs = _documents(spark, root).select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return without_repeats(repeated_spans(docs)).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, root)
    found = identify_languages(docs, language_dictionaries(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near duplicates of the same label and their group."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a language model learned from nine tenths of them."""
    scored = score_texts(_documents(spark, root), _fold(10) > 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    file = bpe.default_tokenizer_file()
    encoded = bpe.encode(_documents(spark, root), file).withColumn("ids_sha256", F.sha2("ids", 256))
    return (bpe.decode(encoded, file)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels.where(_fold(3) != 1)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count and the smallest doc_id of its group of near copies."""
    return near_duplicates(_documents(spark, root))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters keep and remove in each of their 120 orders, for every source."""
    return filter_interactions(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards, whose numbers of documents differ by one at most."""
    return ring_shards(_documents(spark, root), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
