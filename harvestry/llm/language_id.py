"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language is
represented by a raw-content zstandard dictionary, cut from labelled texts; a text
gets the language whose dictionary makes it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 64 * 1024
SAMPLE_CHARACTERS = 2048
BLOCK_BYTES = 16 * 1024
LEVEL = 5
MIN_MARGIN = 0.01


def _letters_only(text: Column) -> Column:
    """Lower-cased words of letters, each followed by a space: signs and numbers say little about the language."""
    return F.concat(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))


def language_dictionaries(labelled: DataFrame, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Cut a dictionary of about size bytes for each language from labelled (text, lang).

    All different texts are counted; then as many as the dictionary needs are chosen
    by the hash of the text, and each gives a passage of SAMPLE_CHARACTERS at a place
    chosen the same way. Copies of a text count once, or they would fill the
    dictionary with one passage. About twice size reaches the driver for each
    language. Rows with a null text or lang are left out. The language with most
    text comes first.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", "text", F.xxhash64("text").alias("h"), F.length("text").alias("n"))
    amounts = {r.lang: r.amount for r in rows.select("lang", "h", "n").distinct().groupBy("lang").agg(
        F.sum(F.least("n", F.lit(SAMPLE_CHARACTERS))).alias("amount")).orderBy(F.desc("amount"), "lang").collect()}
    if not amounts:
        return {}
    # The last hash to draw: a share of the full range of hashes, so that it is never rounded down to none.
    last = F.create_map(*[x for lang, amount in amounts.items() for x in (
        F.lit(lang), F.lit(int(min(1.0, 2 * size / max(amount, 1)) * 2 ** 64) - 2 ** 63 - 1).cast("long"))])
    start = F.pmod("h", F.greatest(F.lit(1), F.col("n") - SAMPLE_CHARACTERS)).cast("int") + 1
    chosen = rows.where(F.col("h") <= last[F.col("lang")]).select(
        "lang", "h", _letters_only(F.col("text").substr(start, F.lit(SAMPLE_CHARACTERS))).alias("text")).distinct().collect()
    passages: dict[str, list[str]] = {lang: [] for lang in amounts}
    for row in sorted(chosen, key=lambda r: (r.lang, r.h, r.text)):
        passages[row.lang].append(row.text)
    return {lang: "".join(texts).encode()[:size] for lang, texts in passages.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Name the language of every text of docs (doc_id, text; other columns are ignored).

    Returns doc_id, lang_pred, score and rejected. A text is compressed whole, in
    blocks, once with each dictionary. score is the winner's share if every saved
    bit doubles a language's odds. rejected marks a result that beats the next
    language by less than min_margin of the size. A text that is null or has no
    letter, and every text if there are no dictionaries, is 'und' with score 0.
    Ties go to the dictionary that comes first.
    """
    names = list(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast([dictionaries[n] for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for content in shared.value:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), min_match=4)
            known.precompute_compress(compression_params=settings)
            compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=known))
        for batch in batches:
            langs, scores, rejected = [], [], []
            for text in batch.column(1).to_pylist():
                if not text or text.isspace() or not names:
                    langs.append("und")
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                data = text.encode()
                blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)
                best = int(sizes.argmin())
                langs.append(names[best])
                scores.append(float(1 / np.exp2(8 * (sizes[best] - sizes)).sum()))
                rejected.append(len(names) > 1 and bool(np.partition(sizes, 1)[1] - sizes[best] < min_margin * sizes[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _letters_only(F.col("text"))).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
