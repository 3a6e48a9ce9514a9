"""Find and remove long byte strings that occur more than once in a corpus.

The question a suffix array answers - which suffixes share their first bytes with
another - is answered by prefix-free parsing. Minima of a rolling hash trigger cuts
that depend on the text alone, so equal passages are cut into equal phrases wherever
they lie. Only distinct phrases (the dictionary) are looked at closely:

* All starts of a phrase share the bytes after its trigger, its core. If the core
  occurs once, none of these starts is repeated.
* If the phrase with everything its starts reach occurs again, all of them are.
* If a core occurs in different phrases, a repeated passage begins or ends here. One
  copy of each such phrase is parsed again with denser triggers, until a phrase is a
  single start.

No suffix array is built and no suffixes are ranked: phrases, and in the end single
starts, are grouped by equal fingerprints, which is all that finding repeats needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.storage import BROADCAST_ROWS, stored
from harvestry.llm.text_arrays import TextSlice, prefix_hashes, range_hashes, slices

LENGTH = 400
TRIGGER_BYTES = 16
TRIGGER_WINDOWS = (256, 32, 1)
HOT_SHARE = 1000
SLICE = 1 << 18
ROWS_AT_ONCE = 500
SPANS = "array<struct<start:int,stop:int>>"


def _windows(length: int) -> list[int]:
    """How dense triggers are from round to round; the first are as far apart as strings of this length allow."""
    room = max(length - TRIGGER_BYTES, 1)
    first = min(TRIGGER_WINDOWS[0], 1 << (room.bit_length() - 1))
    return [first, *[w for w in TRIGGER_WINDOWS if 4 * w <= first or w == 1 < first]]


def _phrases(part: TextSlice, weight: np.ndarray, window: int, length: int) -> tuple[np.ndarray, ...]:
    """Parse the starts with a positive weight: row, first and last start, weight, core and full fingerprint.

    The trigger of a start is the least hash of TRIGGER_BYTES bytes at the next
    window places; consecutive starts with one trigger make a phrase.
    """
    data, offsets = part.data, part.offsets
    row = np.repeat(np.arange(part.rows), np.diff(offsets))
    start = np.flatnonzero((np.arange(len(data)) + length <= offsets[1:][row]) & (weight > 0))
    running = prefix_hashes(data)
    if window > 1 and len(start):
        at = np.arange(len(data) - TRIGGER_BYTES + 1)
        places = np.uint64((1 << max(len(data).bit_length(), 28)) - 1)
        least = (range_hashes(running, at, at + TRIGGER_BYTES) & ~places) | at.astype(np.uint64)
        step = 1
        while step < window:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        trigger = (least[start] & places).astype(np.int64)
    else:
        trigger = start
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = (np.diff(trigger) != 0) | (np.diff(start) != 1) | (np.diff(row[start]) != 0) | (np.diff(weight[start]) != 0)
    edges = np.flatnonzero(new)
    first, last, trigger = start[edges[:-1]], start[edges[1:] - 1], trigger[edges[:-1]]
    return (row[first], first - offsets[row[first]], last - offsets[row[first]], weight[first],
            range_hashes(running, trigger, trigger + length - window + 1), range_hashes(running, first, last + length))


def _parse(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Phrases of texts (key, text, and ranges of starts with weights, or null for all starts)."""
    names = ["key", "first", "last", "weight", "core", "full"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part in slices(batch.column(1), SLICE):
                ranges = batch.column(2).slice(part.first, part.rows)
                if ranges.null_count:
                    weight = np.ones(len(part.data), np.int8)
                else:
                    flat, counts = ranges.flatten(), np.diff(ranges.offsets.to_numpy())
                    begin = np.repeat(part.offsets[:-1], counts)
                    change = np.zeros(len(part.data) + 1, np.int8)
                    first, last, amount = (flat.field(i).to_numpy() for i in range(3))
                    np.add.at(change, begin + first, amount.astype(np.int8))
                    np.subtract.at(change, begin + last + 1, amount.astype(np.int8))
                    weight = np.cumsum(change[:-1], dtype=np.int8)
                row, first, last, amount, core, full = _phrases(part, weight, window, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[part.first + row]), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                    pa.array(amount, pa.int32()), pa.array(core.view(np.int64)), pa.array(full.view(np.int64))], names)

    return texts.select("key", "text", "ranges").mapInArrow(
        run, "key long, first int, last int, weight int, core long, full long")


def _by_document(rows: DataFrame, *fields: str) -> DataFrame:
    """Gather rows into one array a document, at most as long as the document."""
    return rows.groupBy("key").agg(F.collect_list(F.struct(*fields)).alias("ranges"))


def _merged(ranges: DataFrame, length: int) -> DataFrame:
    """Turn ranges of starts into the bytes that their strings cover, joining those that touch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ranges")
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            first, last = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
            base = row << 32
            order = np.argsort(base + first)
            start, stop = (base + first)[order], (base + last + length)[order]
            reach = np.maximum.accumulate(stop)
            new = np.ones(len(start) + 1, bool)
            new[1:-1] = (start[1:] > reach[:-1]) | (np.diff(row[order]) != 0)
            edges = np.flatnonzero(new)
            begins = start[edges[:-1]]
            spans = pa.StructArray.from_arrays([pa.array(begins & 0xFFFFFFFF, pa.int32()), pa.array(
                reach[edges[1:] - 1] & 0xFFFFFFFF, pa.int32())], ["start", "stop"])
            counts = np.bincount(begins >> 32, minlength=len(lists))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, spans)], ["key", "ranges"])

    return ranges.mapInArrow(run, f"key long, ranges {SPANS}")


def _join_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join texts with their ranges; these are broadcast if they are few, or else both sides are shuffled."""
    size = ranges.agg(F.count("*") + F.sum(F.size("ranges"))).first()[0] or 0
    return texts.join(F.broadcast(ranges) if size <= 4 * BROADCAST_ROWS else ranges, "key", how)


def _among(rows: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Rows whose value in column is found, where found also counts each value's rows as total.

    A value with over one in HOT_SHARE of the rows is told by a filter, since there can be
    no more than HOT_SHARE of them; so the rows of a very common passage don't meet in one task.
    """
    often = found.where(F.col("total") * HOT_SHARE > rows.count()).select(column)
    hot = F.col(column).isin([r[0] for r in often.collect()])
    return rows.where(hot).unionByName(rows.where(~hot).join(found.where(~hot).select(column), column, "left_semi"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add repeats to docs: the byte ranges covered by strings of length bytes that start elsewhere too.

    docs needs doc_id and text; all columns are kept, and one named repeats is
    replaced. repeats is an array of (start, stop), ascending and apart, in the
    text's UTF-8 bytes, and empty without any. Strings lie within one row, but may
    repeat within it and overlap. Repeated rows are repeats of each other. Null
    and short texts have none.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    todo = texts.withColumn("ranges", F.lit(None).cast("array<struct<first:int,last:int,weight:int>>"))
    repeated = []
    for window in _windows(length):
        phrases = stored(_parse(todo, window, length), "phrases")
        cores = stored(phrases.groupBy("core").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("total"), F.min("full").alias("low"), F.max("full").alias("high"))
            .where("weight > 1"), "repeated-cores")
        known = stored(_among(phrases, cores, "core"), "repeated-core-phrases")
        kinds = stored(known.groupBy("core", "full").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("total"), F.min(F.struct("key", "first", "last")).alias("copy")),
            "phrase-kinds")
        repeated.append(_among(known, kinds.where("weight > 1"), "full").select("key", "first", "last"))
        if window == 1:
            break
        several = kinds.groupBy("core").agg(F.count("*").alias("total")).where("total > 1")
        copies = _among(kinds.drop("total"), several, "core").select("copy.*", F.least(F.lit(2), "weight").cast("int").alias("weight"))
        todo = _join_ranges(texts, stored(_by_document(copies, "first", "last", "weight"), "phrase-copies"), "inner")
    every = repeated[0]
    for more in repeated[1:]:
        every = every.unionByName(more)
    spans = stored(_merged(_by_document(every, "first", "last"), length), "repeated-spans")
    kept = docs.drop("repeats")
    rows = kept.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*kept.columns).alias("row"))
    return _join_ranges(rows, spans, "left").select("row.*", F.coalesce("ranges", F.array().cast(SPANS)).alias("repeats"))


def _outside(texts: pa.Array, repeats: pa.Array, finish: Callable[[bytes], bytes | str], kind: pa.DataType, words: int = 0) -> pa.Array:
    """finish() of each text's bytes outside its ranges of at least so many words.

    A few rows at a time, which keeps the copies small.
    """
    done = [pa.array([], kind)]
    for first in range(0, len(texts), ROWS_AT_ONCE):
        rows = zip(texts.slice(first, ROWS_AT_ONCE).cast(pa.binary()).to_pylist(),
                   repeats.slice(first, ROWS_AT_ONCE).to_pylist(), strict=True)
        kept = []
        for text, spans in rows:
            text, edges = text or b"", [0]
            for span in spans or ():
                if not words or len(text[span["start"]:span["stop"]].split()) >= words:
                    edges += [span["start"], span["stop"]]
            edges.append(len(text))
            kept.append(finish(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        done.append(pa.array(kept, kind))
    return pa.concat_arrays(done)


def _where_repeated(cut: Callable[..., Column], whole: Column) -> Column:
    """What cut leaves of texts with repeats, and whole for all others, whose texts are not sent to Python."""
    some = F.size("repeats") > 0
    return F.when(some, cut(F.when(some, F.col("text")), F.col("repeats"))).otherwise(whole)


def without_repeats(spanned: DataFrame) -> DataFrame:
    """Add kept to rows with text and repeats: the text's UTF-8 bytes outside these ranges, as binary.

    A range may begin or end within a character. A null text keeps no bytes.
    Only texts with repeats pass through Python.
    """

    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return _outside(texts, repeats, bytes, pa.binary())

    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return spanned.withColumn("kept", _where_repeated(F.arrow_udf(cut, "binary"), whole))


def drop_repeats(docs: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """Cut the repeated strings of length bytes out of text; all columns and rows are kept.

    With words, a repeated passage goes only if it has so many words; length should then be
    what such a passage has at least. A character of which a part is cut goes as a whole.
    Null texts stay null.
    """

    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return _outside(texts, repeats, lambda kept: kept.decode("utf-8", "ignore"), pa.string(), words)

    spanned = repeated_spans(docs, length)
    return spanned.withColumn("text", _where_repeated(F.arrow_udf(cut, "string"), F.col("text"))).select(*docs.columns)
