"""A hidden Markov language model over words.

Latent states emit classes of words, and a class emits its words by their counts in
the corpus. A class is given by how a word ends, so the states' tables have a fixed
size whatever the vocabulary, and rare words share what is learned about others like
them. Baum-Welch passes gather expected counts from all training texts; the scaled
forward recursion then gives the exact probability of each text.

Texts are kept as blocks: token numbers with the block's own vocabulary. The counts
of a word are summed over the vocabularies and joined back to them. A word is known
by its hash, whose lowest bits are replaced by its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.storage import stored
from harvestry.llm.text_arrays import LOWER, mix, slices, split_words

STATES = 8
CLASSES = 4096
LOW = np.uint64(CLASSES - 1)
ENDING_BYTES = 3
SMOOTHING = 0.1
BLOCK_TOKENS = 2_000_000
FIRST_TOKENS, FIRST_PASSES = 300_000, 25
PASSES = 2
SEGMENT = 256
SEGMENTS_TOKENS = 500_000
END = np.uint64(0x3C6EF372FE94F82B)  # stands for the end of a text, among the hashes of words


@dataclass
class MarkovModel:
    """Probabilities of the first state, of the next state, and of a class in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _endings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Class of each word, from its last bytes; class 0 is the end of a text."""
    tail = np.zeros(len(start), np.uint64)
    for i in range(1, ENDING_BYTES + 1):
        at = end - i
        tail = tail * np.uint64(257) + np.where(at >= start, data[np.maximum(at, 0)] + np.uint64(1), np.uint64(0))
    return (1 + mix(tail) % np.uint64(CLASSES - 1)).astype(np.int64)


def _blocks(docs: DataFrame) -> DataFrame:
    """Tokenise docs (doc_id, text, trains) into blocks of many texts."""
    names = ["block", "doc_ids", "trains", "lengths", "tokens", "classes", "words", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def block(parts: list[tuple], ids: list, trains: list) -> pa.RecordBatch:
            hashes, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
            words, tokens, often = np.unique(hashes, return_inverse=True, return_counts=True)
            # Frequent words get small numbers, which take less space.
            order = np.argsort(-often, kind="stable")
            words, tokens = words[order], np.argsort(order)[tokens]
            used = np.repeat(np.array(trains, bool), lengths)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([trains], pa.list_(pa.bool_())),
                pa.array([lengths.astype("<i4").tobytes()]), pa.array([packed(tokens)]),
                pa.array([(words & LOW).astype("<u2").tobytes()]), pa.array([words.view(np.int64)]), pa.array([np.bincount(tokens[used], minlength=len(words))])], names)

        for batch in batches:
            ids, trains, parts, first, size = batch.column(0).to_pylist(), batch.column(2).to_pylist(), [], 0, 0
            for part in slices(batch.column(1)):
                words = split_words(part)
                # The end of a text follows its last word.
                after = np.cumsum(words.counts)
                kinds = _endings(LOWER[part.data], words.start, words.end).astype(np.uint64)
                parts.append((np.insert((words.hash & ~LOW) | kinds, after, END & ~LOW), words.counts + 1))
                size += len(parts[-1][0])
                stop = part.first + part.rows
                if size >= BLOCK_TOKENS or stop == batch.num_rows:
                    yield block(parts, ids[first:stop], trains[first:stop])
                    number, parts, first, size = number + 1, [], stop, 0

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "trains").mapInArrow(
        run, "block long, doc_ids array<long>, trains array<boolean>, lengths binary, tokens binary, "
             "classes binary, words array<long>, counts array<long>")


def packed(numbers: np.ndarray) -> bytes:
    """Token numbers, compressed: first the lowest bytes of all, then the next ones, since high bytes are mostly 0."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    """The token numbers that packed() compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _sequences(lengths: bytes, tokens: bytes, classes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers, their classes and text lengths of a block, whose words have the given classes."""
    numbers = unpacked(tokens)
    return numbers, np.frombuffer(classes, "<u2").astype(np.int64)[numbers], np.frombuffer(lengths, "<i4").astype(np.int64)


def _surroundings(model: MarkovModel, classes: np.ndarray, begins: np.ndarray, sizes: np.ndarray,
                  pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each segment's first state given the text before it, and likelihoods of the text after it by its first state.

    The product of a segment's steps carries both across it. pieces tells how many
    consecutive segments each text has.
    """
    states, emit = len(model.start), np.ascontiguousarray(model.emit.T)
    before, after = np.tile(model.start, (len(sizes), 1)), np.ones((len(sizes), states))
    several = np.flatnonzero(np.repeat(pieces, pieces) > 1)
    several = several[np.argsort(-sizes[several], kind="stable")]
    steps, place = np.empty((len(several), states, states)), np.zeros(len(sizes), np.int64)
    place[several] = np.arange(len(several))
    for first in range(0, len(several), SEGMENTS_TOKENS // SEGMENT):
        some = several[first:first + SEGMENTS_TOKENS // SEGMENT]
        begin, size = begins[some], sizes[some]
        product = steps[first:first + len(some)]
        product[:] = np.eye(states)
        for t in range(int(size[0])):
            n = int(np.searchsorted(-size, -t, "left"))
            seen = product[:n] * emit[classes[begin[:n] + t]][:, None]
            product[:n] = (seen.reshape(-1, states) @ model.move).reshape(seen.shape)
            if t % 8 == 7:
                product[:n] /= product[:n].max(axis=(1, 2), keepdims=True)
    first, count = (np.cumsum(pieces) - pieces)[pieces > 1], pieces[pieces > 1]
    for i in range(1, int(count.max(initial=1))):
        at = first[count > i] + i
        now = np.einsum("ni,nij->nj", before[at - 1], steps[place[at - 1]])
        before[at] = now / now.sum(axis=1, keepdims=True)
    for i in range(int(count.max(initial=1)) - 1, 0, -1):
        at = first[count > i] + i
        now = np.einsum("nij,nj->ni", steps[place[at]], after[at])
        after[at - 1] = now / now.sum(axis=1, keepdims=True)
    return before, after


def expected_counts(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Expected first states, moves and emissions of whole texts, by the forward-backward recursions.

    Texts are worked on in segments of SEGMENT tokens, which are taken side by side;
    each starts from what the rest of its text implies.
    """
    ends = np.cumsum(lengths)
    pieces = -(-lengths // SEGMENT)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(ends - lengths, pieces) + inside * SEGMENT
    sizes = np.minimum(np.repeat(ends, pieces) - begins, SEGMENT)
    before, after = _surroundings(model, classes, begins, sizes, pieces)
    goes_on = (inside + 1 < np.repeat(pieces, pieces))[:, None]
    order = np.argsort(-sizes, kind="stable")
    states = len(model.start)
    totals = [np.zeros(states), np.zeros((states, states)), np.zeros((model.emit.shape[1], states))]
    emit = np.ascontiguousarray(model.emit.T)
    for first in range(0, len(order), SEGMENTS_TOKENS // SEGMENT):
        some = order[first:first + SEGMENTS_TOKENS // SEGMENT]
        begin, size = begins[some], sizes[some]
        active = [int(np.searchsorted(-size, -t, "left")) for t in range(int(size[0]))]
        forward, scales = [], []
        for t, n in enumerate(active):
            now = (forward[-1][:n] @ model.move if t else before[some]) * emit[classes[begin[:n] + t]]
            scales.append(now.sum(axis=1, keepdims=True))
            forward.append(now / scales[-1])
        backward = np.ones((0, states))
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            if len(backward) < n:
                last, ahead = forward[t][len(backward):], after[some[len(backward):n]]
                end = ahead @ model.move.T
                weight = 1 / (last * end).sum(axis=1, keepdims=True)
                totals[1] += model.move * ((last * weight * goes_on[some[len(backward):n]]).T @ ahead)
                backward = np.concatenate([backward, end * weight])
            seen = forward[t] * backward
            c = classes[begin[:n] + t]
            for k in range(states):
                totals[2][:, k] += np.bincount(c, seen[:, k], minlength=len(emit))
            if t:
                ahead = emit[c] * backward / scales[t]
                totals[1] += model.move * (forward[t - 1][:n].T @ ahead)
                backward = ahead @ model.move.T
            else:
                totals[0] += seen[inside[some] == 0].sum(axis=0)
    return totals


def _updated(totals: list[np.ndarray]) -> MarkovModel:
    """The model that expected counts imply; every class keeps a small share in each state."""
    start, move, emit = totals[0] + 1, totals[1] + 1, totals[2].T
    prior = emit.sum(axis=0) + 1
    emit = emit + 0.01 * len(prior) * prior / prior.sum()
    return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _trained(classes: np.ndarray, lengths: np.ndarray, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the training texts of a block."""
    return classes[np.repeat(trains, lengths)], lengths[trains]


def train_model(blocks: DataFrame) -> MarkovModel:
    """Baum-Welch: FIRST_PASSES over the first texts, to tell the states apart, then PASSES over all of them."""
    rng = np.random.default_rng(3)
    model = _updated([np.ones(STATES), np.ones((STATES, STATES)) + 20 * STATES * np.eye(STATES),
                      rng.random((CLASSES, STATES)) * 50])
    columns = ["lengths", "tokens", "classes", "trains"]
    first = blocks.agg(F.min("block")).first()[0]
    for row in blocks.where(F.col("block") == first).select(*columns).collect():
        _, classes, lengths = _sequences(*row[:3])
        classes, lengths = _trained(classes, lengths, np.array(row.trains, bool))
        few = int(np.searchsorted(np.cumsum(lengths), FIRST_TOKENS)) + 1
        for _ in range(FIRST_PASSES if len(lengths) else 0):
            model = _updated(expected_counts(model, classes[:lengths[:few].sum()], lengths[:few]))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for row in batch.to_pylist():
                _, classes, lengths = _sequences(row["lengths"], row["tokens"], row["classes"])
                found = expected_counts(shared.value, *_trained(classes, lengths, np.array(row["trains"], bool)))
                sums = found if sums is None else [a + b for a, b in zip(sums, found, strict=True)]
        if sums is not None:
            table = np.vstack([sums[0][None], sums[1], sums[2]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), *map(pa.array, table.T)], names)

    names = ["row", *(f"state_{k}" for k in range(STATES))]
    for _ in range(PASSES):
        shared = blocks.sparkSession.sparkContext.broadcast(model)
        rows = (blocks.select(*columns).mapInArrow(gather, "row long, " + ", ".join(f"{n} double" for n in names[1:]))
                .groupBy("row").agg(*[F.sum(n).alias(n) for n in names[1:]]).orderBy("row").collect())
        table = np.array([r[1:] for r in rows]).reshape(-1, STATES)
        if len(table):
            model = _updated([table[0], table[1:1 + STATES], table[1 + STATES:]])
    return model


def text_probabilities(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's classes, by the scaled forward recursion over the whole text."""
    order = np.argsort(-lengths, kind="stable")
    begin, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    emit, total, now = np.ascontiguousarray(model.emit.T), np.zeros(len(order)), None
    for t in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -t, "left"))
        now = (model.start if now is None else now[:n] @ model.move) * emit[classes[begin[:n] + t]]
        scale = now.sum(axis=1)
        total[:n] += np.log10(scale)
        now /= scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every text of docs (doc_id, text; other columns are ignored) with a model learned where trains holds.

    Tokens are the words, with A-Z in lower case, and an end. Returns for every
    row doc_id, n_tokens, n_known (tokens that occur in training texts),
    train_tokens (all tokens there), base_score and score, both log10
    probabilities of the text: by the words' smoothed shares alone, and by the
    hidden Markov model. Null and empty texts consist of their end.
    """
    blocks = stored(_blocks(docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))), "token-blocks")
    counted = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
    counts = stored(counted.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("total")), "word-counts")
    size, members = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy(F.col("word").bitwiseAND(int(LOW)).alias("class")).agg(F.sum("total").alias("total"), F.count("*").alias("members")).collect():
        size[row["class"]], members[row["class"]] = row.total, row.members
    shared = docs.sparkSession.sparkContext.broadcast((train_model(blocks), size, members))
    known = (blocks.select("block", F.posexplode("words").alias("place", "word")).join(counts, "word")
             .groupBy("block").agg(F.collect_list(F.struct("place", "total")).alias("known"))
             .select("block", "known.place", "known.total"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, size, members = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                tokens, classes, lengths = _sequences(*(row[name].as_py() for name in ("lengths", "tokens", "classes")))
                kinds = np.frombuffer(row["classes"].as_py(), "<u2")
                total = np.zeros(len(kinds))
                if row["place"].is_valid:
                    total[row["place"].values.to_numpy()] = row["total"].values.to_numpy()
                text = np.repeat(np.arange(len(lengths)), lengths)
                base = np.log10((total + SMOOTHING) / (size.sum() + SMOOTHING * (members.sum() + 1)))
                within = np.log10((total + SMOOTHING) / (size + SMOOTHING * (members + 1))[kinds])
                scores = text_probabilities(model, classes, lengths) + np.bincount(text, within[tokens], len(lengths))
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values, pa.array(lengths), pa.array(np.bincount(text, total[tokens] > 0, len(lengths)).astype(int)),
                    pa.array(np.full(len(lengths), int(size.sum()))), pa.array(np.bincount(text, base[tokens], len(lengths))),
                    pa.array(scores)], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return (blocks.drop("counts", "trains", "words").join(stored(known, "block-counts"), "block", "left")
            .mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
