"""The prefix trie of conversations: which openings they share, and what caching these would save.

Distinct turn sequences are put in one global order and cut into shards of neighbours,
so that no shard grows with a common opening. Each shard packs its sequences into a
double-array trie: with turns numbered densely, the child of state s by turn t is state
BASE[s] + t, and it exists if CHECK there is s. All sequences of a shard walk through the
trie side by side, leaving their counts in the states.

Only openings of a shard's first and last sequence can occur in other shards too. Their
counts are made to add up - a shard sees the sequence before its first and the one after
its last, and leaves to the earliest shard what counts once an opening - and are merged
over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.storage import stored
from harvestry.llm.text_arrays import mix
from harvestry.operators.ids import assign_ids

SHARD_SEQUENCES = 1000
PLACES_AT_ONCE = 512
NO_ENDS = hashlib.sha256().hexdigest()
_LANES = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = (["shard", "a", "b", "parent_a", "parent_b", "depth", "conv_id", "parent_conv_id", *_SUMS], ["open", "parent_open"], ["ends_sha256"])


class DoubleArray:
    """BASE and CHECK of a trie over turns numbered from 0; state 0 is the root."""

    def __init__(self, size: int):
        self.base, self.check, self.used = np.zeros(size, np.int64), np.full(size, -1), np.arange(size) == 0
        self.free = 1  # the first free state

    def _grow(self, size: int) -> None:
        more = max(size - len(self.used), len(self.used))
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, -1)])
        self.used = np.concatenate([self.used, np.zeros(more, bool)])

    def _place(self, turns: np.ndarray) -> int:
        """The first free state that can be the first child, so that the others are free too."""
        place = self.free
        while len(turns) > 1:
            if place + PLACES_AT_ONCE + turns[-1] >= len(self.used):
                self._grow(place + PLACES_AT_ONCE + turns[-1] + 1)
            places = np.arange(place, place + PLACES_AT_ONCE)
            fit = ~self.used[places]
            for turn in turns[1:]:
                fit &= ~self.used[places + turn - turns[0]]
            if fit.any():
                return int(places[fit.argmax()])
            place += PLACES_AT_ONCE
        return place

    def add_children(self, state: int, turns: np.ndarray) -> None:
        """Give a state without children one for each of these ascending turns."""
        base = self._place(turns) - turns[0]
        self.base[state] = base
        self.check[base + turns], self.used[base + turns] = state, True
        while self.used[self.free]:
            self.free += 1
            if self.free + 1 >= len(self.used):
                self._grow(0)

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of states by turns; -1 where there is none."""
        below = self.base[states] + turns
        inside = (below > 0) & (below < len(self.check))
        return np.where(inside & (self.check[np.where(inside, below, 0)] == states), below, -1)


def packed(turns: np.ndarray, lengths: np.ndarray) -> DoubleArray:
    """The trie of sorted sequences, which lie one after another in turns."""
    starts, trie = np.cumsum(lengths) - lengths, DoubleArray(2 * len(turns) + 2)
    states = np.zeros(len(lengths), np.int64)
    for depth in range(lengths.max(initial=0)):
        rows = np.flatnonzero(lengths > depth)
        above, turn = states[rows], turns[starts[rows] + depth]
        new = np.concatenate([[True], (above[1:] != above[:-1]) | (turn[1:] != turn[:-1])])
        parents, children = above[new], turn[new]
        edges = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1], [True]]))
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            trie.add_children(parents[first], children[first:last])
        states[rows] = trie.step(above, turn)
    return trie


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """With how many equal turns two sequences begin."""
    n = min(len(x), len(y))
    return int(np.concatenate([x[:n] != y[:n], [True]]).argmax())


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The trie nodes of one shard's sequences (side 0), with those beside it as sides -1 and 1."""
    shard = shard.combine_chunks().sort_by("place")
    side = shard["side"].to_numpy()
    beside = {s: shard["turns"][i].values.to_numpy() for i, s in enumerate(side) if s}
    rows = shard.filter(pa.array(side == 0))
    names = [n for part in _NODE for n in part]
    if not len(rows):
        return pa.table({n: pa.array([], t) for part, t in zip(_NODE, (pa.int64(), pa.bool_(), pa.string()), strict=True) for n in part})
    lists, chars = rows["turns"].combine_chunks(), rows["chars"].combine_chunks().flatten().to_numpy()
    ids, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    turns = np.unique(ids, return_inverse=True)[1]
    trie = packed(turns, lengths)

    n, low = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    size = len(trie.used)
    n_convs, conv_id, text, depth = (np.zeros(size, np.int64) for _ in range(4))
    conv_id[:] = np.iinfo(np.int64).max
    path = np.tile(_LANES, (size, 1))
    levels, states = [np.zeros(1, np.int64)], np.zeros(len(rows), np.int64)
    n_convs[0], conv_id[0] = n.sum(), low.min()
    edge_paths = [[0], [0]]
    for level in range(1, lengths.max(initial=0) + 1):
        at = np.flatnonzero(lengths >= level)
        place = starts[at] + level - 1
        above = states[at]
        states[at] = now = trie.step(above, turns[place])
        np.add.at(n_convs, now, n[at])
        np.minimum.at(conv_id, now, low[at])
        text[now], depth[now] = chars[place], level
        path[now] = mix(path[above] * _LANES[::-1] + ids[place].view(np.uint64)[:, None])
        levels.append(np.unique(now))
        for row, states_on_path in zip((0, len(rows) - 1), edge_paths, strict=True):
            if lengths[row] >= level:
                states_on_path.append(int(states[row]))

    nodes = np.concatenate(levels)
    first, last = ids[:lengths[0]], ids[starts[-1]:]
    opened, counted = np.zeros(size, bool), np.ones(size, bool)
    if -1 in beside:
        known = edge_paths[0][:_shared(beside[-1], first) + 1]
        opened[known], counted[known] = True, False
    childless = np.bincount(trie.check[nodes[1:]], minlength=size) == 0
    if 1 in beside:
        going_on = edge_paths[1][:_shared(beside[1], last) + 1]
        opened[going_on] = True
        childless[going_on[-1]] &= len(going_on) <= len(last)
    n_children = np.bincount(trie.check[nodes[1:]][counted[nodes[1:]]], minlength=size)
    n_leaves, saved = childless.astype(np.int64), (n_convs - counted) * text
    for level in levels[:0:-1]:
        np.add.at(n_leaves, trie.check[level], n_leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    ends = np.full(size, None, object)
    ends[states] = rows["ends_sha256"].to_pylist()
    above, root = np.maximum(trie.check[nodes], 0), np.arange(len(nodes)) == 0
    lanes = path.view(np.int64)
    return pa.table([
        pa.array(np.full(len(nodes), shard["shard"][0].as_py())), *[pa.array(lanes[nodes, i]) for i in (0, 1)],
        *[pa.array(lanes[above, i], mask=root) for i in (0, 1)], pa.array(depth[nodes]), pa.array(conv_id[nodes]),
        pa.array(conv_id[above], mask=root), *[pa.array(x[nodes]) for x in (n_convs, n_children, n_leaves, saved)],
        pa.array(opened[nodes]), pa.array(opened[above] & ~root), pa.array(ends[nodes], pa.string())], names)


def _members(paths: DataFrame) -> DataFrame:
    """Each distinct sequence's number of conversations, the smallest conv_id, and the digest of all of them.

    A digest needs all its ids in order, so one task reads those of a sequence. It holds a
    batch at a time, however many conversations are alike.
    """
    names = ["conv_id", "n_convs", "ends_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, low, count, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            a, b, ids = (batch.column(i).to_numpy() for i in range(3))
            edges = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]])) if len(a) else [0]
            done = []
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                if (a[start], b[start]) != last:
                    if last:
                        done.append((low, count, digest.hexdigest()))
                    last, low, count, digest = (a[start], b[start]), int(ids[start]), 0, hashlib.sha256()
                digest.update((b"," if count else b"") + ",".join(map(str, ids[start:stop].tolist())).encode())
                count += int(stop - start)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema)
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (low, count, digest.hexdigest()), strict=True))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    keys = paths.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return keys.mapInArrow(run, "conv_id long, n_convs long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening (the first turns, from none to all) of the conversations.

    turns has conv_id, turn, role and text, where turn orders a conversation, null first;
    other columns are ignored. A null role or text is empty, and turns are equal if both
    are. Turns with the same number come in an arbitrary but fixed order. conversations
    lists the conv_ids to count, which may have no turns; by default it is those of turns.
    Rows without conv_id are left out, and without conversations there is no row.

    Returns conv_id (the smallest of those that begin so), depth (turns), parent_conv_id,
    n_convs, n_children, n_leaves (openings below that nothing extends), saved_tokens
    (code points below that a cache would not read again) and ends_sha256 (of the sorted
    conv_ids that end here). A conversation must fit in a task as two numbers a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    numbered = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("id"), F.length(text).alias("chars")).alias("t"))
    paths = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = ids.join(paths, "conv_id", "left")
    paths = paths.select("conv_id", *[F.coalesce(F.col(f"t.{c}").cast("array<long>"), F.array().cast("array<long>")).alias(n)
                                      for c, n in (("id", "turns"), ("chars", "chars"))])
    paths = stored(paths.select("*", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b")), "turn-paths")
    sequences = paths.select("conv_id", "turns", "chars").join(_members(paths), "conv_id")

    placed = assign_ids(sequences, ["turns", "conv_id"], -1, id_col="place")
    shard, within = F.floor(F.col("place") / SHARD_SEQUENCES), F.col("place") % SHARD_SEQUENCES
    # A sequence at the edge of a shard is also shown to the neighbour.
    seen = F.array_compact(F.array(
        F.struct(shard.alias("shard"), F.lit(0).alias("side")),
        F.when((within == 0) & (shard > 0), F.struct((shard - 1).alias("shard"), F.lit(1).alias("side"))),
        F.when(within == SHARD_SEQUENCES - 1, F.struct((shard + 1).alias("shard"), F.lit(-1).alias("side")))))
    kinds = [f"{n} {t}" for part, t in zip(_NODE, ("long", "boolean", "string"), strict=True) for n in part]
    nodes = stored(placed.withColumn("to", F.explode(seen)).select("to.shard", "to.side", *placed.columns)
                   .groupBy("shard").applyInArrow(_shard_nodes, ", ".join(kinds)), "trie-nodes")

    upper = stored(nodes.where("open").groupBy("a", "b").agg(
        *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "depth", "ends_sha256")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _SUMS]), "shared-nodes")
    above = upper.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    # Parents are looked up shard by shard: one opening may have very many children.
    shown = nodes.where("open").select("shard", F.col("a").alias("parent_a"), F.col("b").alias("parent_b")).join(above, ["parent_a", "parent_b"])
    inner = nodes.where("NOT open")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return (inner.where("NOT parent_open").select(*columns)
            .unionByName(inner.where("parent_open").drop("parent_conv_id").join(shown, ["shard", "parent_a", "parent_b"]).select(*columns))
            .unionByName(upper.join(above, ["parent_a", "parent_b"], "left").select(*columns)))
