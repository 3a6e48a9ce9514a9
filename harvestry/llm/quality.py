"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry labels, though often a part of the text decides. Each
text is cut into passages; each passage is encoded, a gated attention weighs the
passages of a document, and the weighted sum is scored. All parts are learned
together from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.text_arrays import TextSlice, slices, split_words

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 6000
HIDDEN, GATES, STEPS, RATE, DECAY = 16, 8, 400, 0.02, 1e-4

# Byte classes: lower case and non-ASCII letters, upper case, digits, white space, then each other ASCII sign.
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58], _CLASS[[9, 10, 11, 12, 13, 32]] = 1, 2, 3
_SIGNS = [b for b in range(128) if _CLASS[b] == 0 and not 97 <= b < 123]
_CLASS[_SIGNS] = np.arange(4, 4 + len(_SIGNS))
_CLASSES = 4 + len(_SIGNS)
FEATURES = _CLASSES + 3


def passage_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and features of every passage of PASSAGE_WORDS words; a row without words is one empty passage.

    The features are the square roots of the shares of each byte class, the share
    of words that repeat the one before and of those that occurred earlier in the
    passage, and the logarithm of the mean word length.
    """
    words = split_words(part)
    passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    total = int(passages.sum())
    row = np.repeat(np.arange(part.rows), passages)
    position = np.arange(len(words.hash)) - (np.cumsum(words.counts) - words.counts)[words.row]
    passage = first[words.row] + position // PASSAGE_WORDS
    # Bytes belong to the passage of the last word that began before them.
    begins = part.offsets[:-1][row]
    opening = np.flatnonzero(position % PASSAGE_WORDS == 0)
    opening = opening[position[opening] > 0]
    begins[passage[opening]] = words.start[opening]
    sizes = np.diff(np.append(begins, part.offsets[-1]))
    owner = np.repeat(np.arange(total), sizes)
    shares = np.bincount(owner * _CLASSES + _CLASS[part.data], minlength=total * _CLASSES).reshape(total, _CLASSES)
    n = np.bincount(passage, minlength=total)
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((words.hash, passage))
    seen = np.zeros(len(order), bool)
    seen[1:] = (words.hash[order[1:]] == words.hash[order[:-1]]) & (passage[order[1:]] == passage[order[:-1]])
    size = np.maximum(n, 1)
    return row, np.column_stack([
        np.sqrt(shares / np.maximum(sizes, 1)[:, None]), np.bincount(passage[same], minlength=total) / size,
        np.bincount(passage[order[seen]], minlength=total) / size, np.log1p(sizes / size) / 4]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the scorer."""

    weights: dict[str, np.ndarray]

    def forward(self, row: np.ndarray, x: np.ndarray, rows: int) -> dict[str, np.ndarray]:
        """All layers for passages x of documents row (sorted, each of the rows documents present)."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, s = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        e = (t * s) @ w["attend"]
        starts = np.searchsorted(row, np.arange(rows))
        a = np.exp(e - np.maximum.reduceat(e, starts)[row])
        a /= np.add.reduceat(a, starts)[row]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "starts": starts,
                "p": _sigmoid(z @ w["score"] + w["score_bias"])}

    def gradients(self, row: np.ndarray, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log loss."""
        w, f = self.weights, self.forward(row, x, len(labels))
        error = (f["p"] - labels) / len(labels)
        back = np.outer(error, w["score"])[row]
        pull = (back * f["h"]).sum(axis=1)
        attention = f["a"] * (pull - np.add.reduceat(f["a"] * pull, f["starts"])[row])
        both = np.outer(attention, w["attend"])
        content, gate = both * f["s"] * (1 - f["t"] ** 2), both * f["t"] * f["s"] * (1 - f["s"])
        hidden = (f["a"][:, None] * back + content @ w["content"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ hidden, "encode_bias": hidden.sum(axis=0), "content": f["h"].T @ content,
                "gate": f["h"].T @ gate, "attend": (f["t"] * f["s"]).T @ attention, "score": f["z"].T @ error,
                "score_bias": error.sum()}


def fit(row: np.ndarray, x: np.ndarray, labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Learn from passages x of documents row with 0/1 labels, by Adam steps over all of them."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
              "attend": (GATES,), "score": (HIDDEN,), "score_bias": ()}
    model = QualityModel({k: rng.normal(0, 0.5 / np.sqrt(max(s[0], 1) if s else 1), s) for k, s in shapes.items()})
    if not len(labels):
        model.weights = {k: np.zeros(s) for k, s in shapes.items()}
        return model
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, g in model.gradients(row, x, labels).items():
            g = g + DECAY * model.weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model.weights[k] = model.weights[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model to docs (doc_id, text) and labels (doc_id, quality 0 or 1).

    Of the labelled documents, about sample are used, chosen by the hash of their
    doc_id; only their passage features reach the driver. Rows with a null id or
    quality are left out, and of repeated ids the lowest label counts. Without
    any usable row the model scores every text 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                row, x = passage_features(part)
                ids, y = (batch.column(i).slice(part.first, part.rows) for i in (0, 2))
                cuts = np.searchsorted(row, np.arange(part.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [ids, y, pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    ["doc_id", "label", "x"])

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", F.col("label").cast("double").alias("label"))
            .mapInArrow(run, "doc_id long, label double, x binary").collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.x)))
    passages = [np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(np.repeat(np.arange(len(rows)), [len(p) for p in passages]),
               np.concatenate([np.zeros((0, FEATURES), np.float32), *passages]), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality_score, from 0 to 1, to every row of docs; null and empty texts are scored as an empty passage.

    All columns of docs are kept; one already named quality_score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in slices(texts):
            row, x = passage_features(part)
            scores.append(shared.value.forward(row, x, part.rows)["p"])
        return pa.array(np.concatenate(scores))

    return docs.withColumn("quality_score", F.arrow_udf(run, "double")("text"))
