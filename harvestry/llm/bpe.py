"""Byte-level BPE encoding and decoding with a given vocabulary file.

A text is cut into pieces by the usual pattern for letters, numbers, other
signs and white space. Each distinct piece is encoded once per column batch,
many at a time: a row of a matrix holds a segment tree over the ranks of the
piece's adjacent pairs. Its root names the leftmost pair of lowest rank; merging
that pair changes three leaves, and the tree is put right from these upwards,
until no pair can be merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES_AT_ONCE = 1 << 14
PIECES_KEPT = 1 << 19
TEXT_AT_ONCE = 1 << 20
NO_MERGE = np.int64(1) << 62


@dataclass
class Vocabulary:
    """The tables of a byte-level BPE file.

    byte_ids: token of each single byte. pairs, merged: sorted keys of mergeable
    pairs (left * 2 ** 32 + right) with the token they make; ranks: their order
    of merging. tokens: the bytes of each token. special: texts with a token of
    their own, taken out before anything else.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    tokens: list[bytes]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 signs stand for themselves, and the remaining bytes, in
    order, for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, letters = content["model"]["vocab"], byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for text, i in ids.items():
        tokens[i] = bytes(letters[c] for c in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    keys = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    return Vocabulary(np.array([ids[c] for c in sorted(letters, key=letters.get)], np.int64), keys[order],
                      np.array([ids[a + b] for a, b in merges], np.int64)[order], order, tokens, special)


def _merge_all(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Merge the pairs of many pieces, in place; merged-away positions become -1.

    symbols has a row a piece and a power of two of columns. Node k of a tree has
    the children 2k and 2k + 1, the leaves are the last columns. A leaf holds
    rank * width + position, so that the least value is the leftmost lowest rank.
    """
    count, width = symbols.shape
    tree = np.full((count, 2 * width), NO_MERGE)
    place = np.arange(width)
    after = np.broadcast_to(place + 1, (count, width)).copy()
    before = np.broadcast_to(place - 1, (count, width)).copy()

    def values(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        found = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        return np.where((vocabulary.pairs[found] == keys) & (left >= 0) & (right >= 0),
                        vocabulary.ranks[found] * width + at, NO_MERGE)

    tree[:, width:-1] = values(symbols[:, :-1], symbols[:, 1:], place[:-1])
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    rows = np.flatnonzero(tree[:, 1] < NO_MERGE)
    while len(rows):
        at = tree[rows, 1] % width
        gone = after[rows, at]
        key = (symbols[rows, at] << 32) + symbols[rows, gone]
        symbols[rows, at] = vocabulary.merged[np.searchsorted(vocabulary.pairs, key)]
        symbols[rows, gone] = -1
        following, previous = after[rows, gone], before[rows, at]
        after[rows, at] = following
        inside, later = following < lengths[rows], np.minimum(following, width - 1)
        before[rows[inside], following[inside]] = at[inside]
        own = np.where(inside, values(symbols[rows, at], symbols[rows, later], at), NO_MERGE)
        first = np.maximum(previous, 0)
        prior = np.where(previous >= 0, values(symbols[rows, first], symbols[rows, at], first), NO_MERGE)
        tree[rows, width + gone] = NO_MERGE
        tree[rows, width + first] = prior
        tree[rows, width + at] = own
        nodes = [width + gone, width + at, width + first]
        for _ in range(width.bit_length() - 1):
            nodes = [n >> 1 for n in nodes]
            for n in nodes:
                tree[rows, n] = np.minimum(tree[rows, 2 * n], tree[rows, 2 * n + 1])
        rows = rows[tree[rows, 1] < NO_MERGE]
    return symbols


class Encoder:
    """Encodes texts, remembering the pieces that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECE).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {t: i for i, t in enumerate(self.vocabulary.special)}
        self.starts = np.arange(len(self.number))
        self.sizes = np.ones(len(self.number), np.int64)
        self.ids = np.array(list(self.vocabulary.special.values()), np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and append their tokens to the known ones."""
        data = [p.encode() for p in pieces]
        lengths = np.array([len(d) for d in data])
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(data)
        order = np.argsort(lengths, kind="stable")
        first = 0
        while first < len(order):
            width = max(2, 1 << int(lengths[order[first]] - 1).bit_length())
            stop = min(int(np.searchsorted(lengths[order], width, "right")),
                       first + max(1, PIECES_AT_ONCE * 8 // width))
            some = order[first:stop]
            flat = self.vocabulary.byte_ids[np.frombuffer(b"".join(data[i] for i in some), np.uint8)]
            symbols = np.full((len(some), width), -1, np.int64)
            symbols[np.arange(width) < lengths[some, None]] = flat
            symbols = _merge_all(self.vocabulary, symbols, lengths[some])
            left = symbols >= 0
            for i, ids in zip(some, np.split(symbols[left], np.cumsum(left.sum(axis=1))[:-1]), strict=True):
                found[i] = ids
            first = stop
        sizes = np.array([len(x) for x in found], np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.number) > PIECES_KEPT:
            self.forget()
        known, number, numbers, counts = len(self.number), self.number, [], []
        for text in texts:
            parts = self.special.split(text) if any(s in text for s in self.vocabulary.special) else [text]
            size = 0
            for i, part in enumerate(parts):
                found = [part] if i % 2 else self.pieces(part)
                numbers += [number.setdefault(p, len(number)) for p in found]
                size += len(found)
            counts.append(size)
        if len(number) > known:
            self._learn(list(number)[known:])
        numbers = np.array(numbers, np.int64)
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + sizes, sizes)]
        cuts = np.concatenate([[0], ends])[np.cumsum(counts)]
        return np.split(ids, cuts[:-1])


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about TEXT_AT_ONCE characters each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= TEXT_AT_ONCE or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text of docs (doc_id, text; other columns are ignored).

    Returns doc_id, n_tokens and ids, the tokens as little-endian unsigned
    32-bit integers one after another. Null and empty texts have no tokens.
    Every row is encoded, repeated ones and those without doc_id too. The
    vocabulary file is read on the driver and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, stop in _portions(texts):
                ids = encoder.encode([t or "" for t in texts[first:stop]])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, stop - first), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ids (as encode returns them) by decoded, their text, and keep all other columns.

    Bytes that are no UTF-8 become U+FFFD; null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield batch.drop_columns(["ids"]).append_column("decoded", pa.array(texts, pa.string()))

    others = [c for c in encoded.columns if c not in ("ids", "decoded")]
    return encoded.select(*others, "ids").mapInArrow(run, encoded.select(*others).schema.add("decoded", "string"))


def default_tokenizer_file() -> str:
    """The general English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
