"""From raw documents to training tokens, one stage after another.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of the source
tables, and returns the documents that it keeps; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import bpe
from harvestry.llm.jaccard import without_near_duplicates
from harvestry.llm.mixing import mix_sources, mixed_documents
from harvestry.llm.quality import score_quality, train_quality
from harvestry.llm.repeats import drop_repeats
from harvestry.llm.storage import stored

PASSAGE_WORDS = 50
PASSAGE_BYTES = 150  # 50 words and the spaces between them take at least this much in real texts


def _counted(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date with text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier, learned from the labels table, scores below one half."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once out of the texts."""
    return _counted(drop_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of each source by its weight; a document appears once for each pass that takes from it."""
    return _counted(mixed_documents(docs, mix_sources(docs)[1]))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as tokens."""
    return bpe.encode(docs, bpe.default_tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each one's result before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
