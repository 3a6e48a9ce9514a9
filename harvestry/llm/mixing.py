"""Mix sources to target weights, as blocks of words dealt to output shards.

The texts of each source, one after another, are a stream of words cut into blocks
of equal length. Each output shard draws how many blocks it takes from every source
from a multinomial distribution. A source's draws are numbered, and a pseudorandom
permutation maps the numbers to blocks: the whole source is used once before any
block is used again. Blocks then meet their texts in a join by block number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.storage import stored
from harvestry.llm.text_arrays import mix, slices, split_words

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST = 2.0
BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
RUN_DOCUMENTS = 10_000
SEED = 11


def targets(sizes: Sequence[int], weights: Sequence[float], total: float = TOTAL, most: float = MOST) -> list[float]:
    """Split total times all sizes by weight, at most `most` times its own size to each.

    What exceeds a limit is shared again by weight among the others.
    """
    left, out = total * sum(sizes), [0.0] * len(sizes)
    open_ = list(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * share
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. n - 1 applied to index: a Feistel cipher, repeated until within range."""
    half = max(1, -(-(n - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        left, right = out[open_] >> np.uint64(half), out[open_] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) << 32)) & low)
        out[open_] = (left << np.uint64(half)) | right
        open_ = open_[out[open_] >= n]
    return out.astype(np.int64)


def _streams(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Where each document's words begin in its source's stream.

    A source is packed in runs of about RUN_DOCUMENTS documents, chosen by hash, so
    that no task orders a whole source.
    """
    runs = -(-docs.count() // RUN_DOCUMENTS) or 1
    rows = docs.join(F.broadcast(plan.select("source", "number")), docs["source"].eqNullSafe(plan["source"])).select(
        "key", "size", "number", F.pmod(F.xxhash64("key"), F.lit(runs)).alias("run")).where("size > 0")
    starts = rows.groupBy("number", "run").agg(F.sum("size").alias("words")).select(
        "number", "run", (F.sum("words").over(Window.partitionBy("number").orderBy("run")) - F.col("words")).alias("base"))
    within = F.sum("size").over(Window.partitionBy("number", "run").orderBy("key")) - F.col("size")
    return rows.withColumn("within", within).join(starts, ["number", "run"]).select(
        "key", "size", "number", (F.col("base") + F.col("within")).alias("start"))


def _slots(plan: DataFrame, sources: list[dict]) -> DataFrame:
    """One row for each block that a shard takes: shard, source number, block, pass over the source, words to take."""
    spark = plan.sparkSession
    draws = np.array([s["slots"] for s in sources], float)
    shards = max(1, round(draws.sum() / SHARD_BLOCKS))
    chances = draws / max(draws.sum(), 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            counts = [np.random.default_rng([SEED, i]).multinomial(round(draws.sum() / shards), chances) for i in ids]
            counts = np.array(counts, np.int64).reshape(len(ids), len(chances))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, len(chances))), pa.array(
                np.tile(np.arange(len(chances)), len(ids))), pa.array(counts.ravel())], ["shard", "number", "drawn"])

    order = Window.partitionBy("number").orderBy("shard")
    # What a source is drawn beyond its slots is void; what is still open goes to one more shard.
    rest = plan.select(F.lit(shards).cast("long").alias("shard"), "number", F.col("slots").alias("drawn"))
    drawn = (spark.range(shards).mapInArrow(draw, "shard long, number long, drawn long").unionByName(rest)
             .join(F.broadcast(plan), "number").withColumn("stop", F.sum("drawn").over(order))
             .withColumn("first", F.col("stop") - F.col("drawn")).where("first < slots AND drawn > 0")
             .withColumn("slot", F.explode(F.sequence("first", F.least("stop", "slots") - 1))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, number, slot = (c.to_numpy() for c in batch.columns)
            block, turn, words = (np.zeros(len(slot), np.int64) for _ in range(3))
            for i in np.unique(number):
                s, at = sources[i], number == i
                turn[at], index = slot[at] // s["blocks"], slot[at] % s["blocks"]
                for t in np.unique(turn[at]):
                    # The last block is shorter and keeps its place at the end of each pass.
                    some = np.flatnonzero(at)[(turn[at] == t) & (index < s["blocks"] - 1)]
                    block[some] = permuted(slot[some] % s["blocks"], s["blocks"] - 1, int(i) * 64 + int(t))
                block[at] = np.where(index == s["blocks"] - 1, index, block[at])
                words[at] = np.where(slot[at] == s["slots"] - 1, s["last"], BLOCK_WORDS)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard, number, slot, turn, block, words)],
                                             ["shard", "number", "slot", "pass", "block", "words"])

    return drawn.select("shard", "number", "slot").mapInArrow(
        place, "shard long, number long, slot long, pass long, block long, words long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                most: float = MOST) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of docs (doc_id, text, source; other columns are ignored).

    Sources in code point order, null last, weigh weights, repeating; targets()
    tells how many words each gives. Returns two tables:

    documents: key, doc_id, size, source_size and target. Rows that repeat doc_id
    and text are one document. Null texts have no words.

    pieces: shard, slot, key, pass, first and words: words first .. first + words - 1
    of a document in a block of a shard. pass counts the uses of the source. No word
    is used more often than `most`, rounded up. The same input gives the same mix.

    The table of sources, a row each, is planned on the driver.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col("source").cast("string"),
                               words.alias("size")).dropDuplicates(["key"]), "document-sizes")
    sums = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                  key=lambda r: (r.source is None, r.source or ""))
    aims = targets([r.size for r in sums], [weights[i % len(weights)] for i in range(len(sums))], total, most)
    sources = []
    for i, (row, aim) in enumerate(zip(sums, aims, strict=True)):
        passes, rest = divmod(round(aim), row.size) if row.size else (0, 0)
        blocks = max(1, -(-row.size // BLOCK_WORDS))
        slots = passes * blocks + -(-rest // BLOCK_WORDS)
        sources.append({"source": row.source, "number": i, "source_size": row.size, "target": float(aim), "blocks": blocks,
                        "slots": slots, "last": rest - (slots - passes * blocks - 1) * BLOCK_WORDS if rest else BLOCK_WORDS})
    plan = spark.createDataFrame([tuple(s.values()) for s in sources], "source string, number long, source_size long, "
                                 "target double, blocks long, slots long, last long")
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)))
    spread = _streams(sized, plan).withColumn("block", block)
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("words"))
    pieces = (spread.join(_slots(plan.select("number", "slots"), sources), ["number", "block"])
              .select("shard", "slot", "key", "pass", (begin - F.col("start")).alias("first"), (end - begin).alias("words"))
              .where("words > 0"))
    listed = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).select(
        "key", "doc_id", "size", "source_size", "target")
    return listed, pieces


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix as documents: for each pass, a row with the words taken from a text, with the signs between them.

    All columns of docs are kept; a text taken whole is unchanged.
    """

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in slices(texts):
            words = split_words(part)
            base = np.cumsum(words.counts) - words.counts
            for i, taken in enumerate(ranges.slice(part.first, part.rows).to_pylist()):
                text = part.data[part.offsets[i]:part.offsets[i + 1]].tobytes()
                runs: list[list[int]] = []
                for piece in sorted(taken, key=lambda p: p["first"]):
                    if runs and runs[-1][1] == piece["first"]:
                        runs[-1][1] += piece["words"]
                    else:
                        runs.append([piece["first"], piece["first"] + piece["words"]])
                if runs != [[0, words.counts[i]]]:
                    places = [(words.start[base[i] + a], words.end[base[i] + b - 1]) for a, b in runs]
                    text = b"\n".join(part.data[a:b].tobytes() for a, b in places)
                out.append(text.decode())
        return pa.array(out, pa.string())

    ranges = pieces.groupBy("key", "pass").agg(F.collect_list(F.struct("first", "words")).alias("ranges"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    return (rows.join(ranges, "key").withColumn("text", F.arrow_udf(cut, "string")("row.text", "ranges"))
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
