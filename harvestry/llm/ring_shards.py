"""Dealing documents to shards by a consistent-hash ring with bounded loads.

Documents and shards have places on a ring; a shard has many (its virtual nodes). A
document goes to the shard that follows it clockwise, and from a full shard on to the
next that has room. Loads are bounded so that balance is certain, and since places do not
depend on the number of shards, few documents move when a shard is added.

The ring has a fixed number of segments. Only their document counts reach the driver,
where full shards pass on what they can't hold as ranges of places. Each document then
finds its shard, and its slot there, from its rank on the ring; no text is moved.
"""

from __future__ import annotations

import bisect
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from harvestry.operators.ids import assign_ids

SEGMENT_BITS = 16
VIRTUAL_NODES = 256


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[list[int]]:
    """For each segment of the ring, the shards with a place in it, or else the one that follows it clockwise."""
    owners: list[list[int]] = [[] for _ in range(1 << SEGMENT_BITS)]
    for shard in range(shards):
        for i in range(virtual_nodes):
            owners[xxh64_intdigest(f"{shard}/{i}") >> (64 - SEGMENT_BITS)].append(shard)
    following = next(o for o in owners if o)[:1]
    for segment in reversed(range(len(owners))):
        owners[segment] = owners[segment] or following
        following = owners[segment][:1]
    return owners


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard may hold: without slack, all together exactly as many as there are."""
    if slack:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def dealt_ranges(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each segment go: (segment, first rank, last rank, shard, slot of the first).

    Ranks number the rows of all segments from 0 in ring order. Every shard first takes
    rows of its own segments; what is left over goes on clockwise to shards with room.
    """
    owners, room = ring_owners(shards), capacities(sum(counts.values()), shards, slack)
    used, ranges = [0] * shards, []

    def deal(segment: int, first: int, stop: int, to: list[int]) -> int:
        """Give ranks from first on to shards with room; returns the first that none could take."""
        for shard in to:
            n = min(stop - first, room[shard] - used[shard])
            if n > 0:
                ranges.append((segment, first, first + n - 1, shard, used[shard]))
                used[shard], first = used[shard] + n, first + n
        return first

    left_over, start = {}, 0
    for segment in sorted(counts):
        stop = start + counts[segment]
        left_over[segment] = deal(segment, start, stop, owners[segment]), stop
        start = stop
    passed: deque[tuple[int, int, int]] = deque()
    for step in range(2 << SEGMENT_BITS):  # the second time around for what passes the end of the ring
        segment = step % (1 << SEGMENT_BITS)
        passed.append((segment, *left_over.pop(segment, (0, 0))))
        while passed:
            source, first, stop = passed.popleft()
            first = deal(source, first, stop, owners[segment])
            if first < stop:
                passed.appendleft((source, first, stop))
                break
    return ranges


def ring_shards(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Add shard and slot to doc_id, size and text_crc32 of every document.

    size is the text's UTF-8 bytes plus 16. Without slack, the numbers of rows in two
    shards differ by one at most; with slack, a shard holds up to that share more than the
    average, and fewer documents move when shards are added. Slots number a shard's rows
    from 0. The place on the ring is a hash of the text, so copies lie together until
    their shard is full; their order is that of doc_id. A null text is an empty one.
    Repeated rows are dealt one by one. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64(text)
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       place.alias("place"), F.shiftrightunsigned(place.bitwiseXOR(F.lit(-1 << 63)), 64 - SEGMENT_BITS).alias("segment"))
    ranked = assign_ids(rows, ["place", "doc_id", "size"], -1, id_col="rank")
    counts = {r.segment: r["count"] for r in ranked.groupBy("segment").count().collect()}
    ranges = docs.sparkSession.createDataFrame(
        dealt_ranges(counts, shards, slack), "segment long, first long, last long, shard int, slot long")
    found = ranked.join(F.broadcast(ranges), "segment").where("rank BETWEEN first AND last")
    return found.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
