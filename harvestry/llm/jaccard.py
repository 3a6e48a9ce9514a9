"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents of one size band that share a rare shingle meet in a tile, sorted by set
size; in it, each is compared only with those whose size allows the similarity,
first by hashed bitmaps, whose differing bits bound the overlap from above, and then
by intersecting the sorted shingle arrays. Bitmaps grow with the band, and sets near
the upper edge of a band are in the next one too.

Similar sets always share one of the first few shingles of any common order
(the prefix), so no link is missed. Shingles that are frequent in the corpus
come last in that order, which keeps passages that many documents share from
bringing those documents together.

Large groups of near copies would bring every pair of them together many times.
So documents that agree in hashes of the whole set are chained first, and the
exhaustive comparison only looks for links between different chains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.components import components
from harvestry.llm.shingles import BITMAP_BITS, COMMON_BITS, band_keys, bitmaps, fingerprints, narrowed, shingle_hashes, shingle_sets, size_band
from harvestry.llm.storage import keep_ids, stored
from harvestry.llm.text_arrays import slices

COMMON_SHINGLES = 500_000
BANDS, BAND_ROWS = 4, 3
TILE_ROWS = 2048
PAIRS_AT_ONCE = 1 << 18
HASH_RANGES = 16  # how many parts a column batch's shingles are counted in, which bounds the memory for sorting them
_TILE = ["band", "token", "i", "j"]


def _frequent(docs: DataFrame) -> np.ndarray:
    """Mark the corpus's most frequent shingles in a table of 2 ** COMMON_BITS flags.

    Every column batch counts all its shingles and reports those that occur more
    often than once in two thousand texts; the largest sums are marked. Only the
    order of comparison depends on this, never the result.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(part)[1] for part in slices(batch.column(0))]
            for i in range(HASH_RANGES if found else 0):
                h, n = np.unique(np.concatenate([h[h % np.uint64(HASH_RANGES) == i] for h in found]), return_counts=True)
                often = n > max(2, batch.num_rows // 2000)
                yield pa.RecordBatch.from_arrays([pa.array(h[often].view(np.int64)), pa.array(n[often])], ["h", "n"])

    top = (docs.select("text").mapInArrow(counts, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "h").limit(COMMON_SHINGLES).select("h").collect())
    table = np.zeros(1 << COMMON_BITS, bool)
    table[np.array([r.h for r in top], np.int64) & ((1 << COMMON_BITS) - 1)] = True
    return table


def _signatures(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Set size, fingerprint, bitmap and prefix shingles of every row of docs."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    names = ["doc_id", "n_shingles", "fp_a", "fp_b", "low_band", "high_band", "bitmap", "tokens", "bands"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sizes, values = shingle_sets(part, shared.value)
                a, b = fingerprints(sizes, values)
                highest = size_band(sizes * 100 // percent)
                length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                offsets = np.concatenate([[0], np.cumsum(length)])
                take = np.arange(offsets[-1]) + np.repeat(np.cumsum(sizes) - sizes - offsets[:-1], length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, part.rows), pa.array(sizes.astype(np.int64)),
                    pa.array(a), pa.array(b), pa.array(size_band(sizes)), pa.array(highest),
                    pa.array(bitmaps(sizes, values, highest), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[take].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes > 0)]) * BANDS, pa.int32()), pa.array(
                        band_keys(sizes, values, BANDS, BAND_ROWS).ravel().view(np.int64))),
                ], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, fp_a long, fp_b long, low_band long, high_band long, bitmap binary, "
             "tokens array<long>, bands array<long>")


def _tiles(rows: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Deal rows of (token, place, node) to tiles of documents that share a token.

    Most tokens have a single document, so all rows are shuffled just once, to find
    the others; only these get the components that labels has for their documents.

    Tokens whose documents are all in one component are done. Of tokens with the same
    documents, as those of a shared passage are, the first is enough. Those with more
    than TILE_ROWS documents are cut into blocks, and each pair of blocks is a
    tile of its own, so that no task holds a whole large group.
    """
    shared = rows.withColumn("size", F.count("*").over(Window.partitionBy("token"))).where("size > 1")
    if labels is None:
        shared = shared.withColumn("component", F.col("node"))
    else:
        shared = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shared = stored(shared, "shared-tokens")
    first = (shared.groupBy("token", "size").agg(F.bit_xor(F.xxhash64("node")).alias("members"),
                                                 F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("again"),
                                                 F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").groupBy("size", "members", "again").agg(F.min("token").alias("token")).select("token"))
    return (shared.join(first, "token").withColumn("blocks", F.ceil(F.col("size") / TILE_ROWS))
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("token", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "place", "node", "component"))


def _by_band(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """The columns of a batch sorted by band, a band at a time, with bitmaps of the band's width."""
    columns = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in batch.schema.names}
    edges = np.flatnonzero(np.diff(columns["band"], prepend=-1, append=-1))
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        part = {k: v[start:stop] for k, v in columns.items()}
        yield part | {"bitmap": np.stack([narrowed(x, int(part["band"][0])) for x in part["bitmap"]])}


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Columns of consecutive whole tiles of one band, and where each begins and ends, from rows sorted by tile."""
    held: dict[str, np.ndarray] = {}

    def bounds() -> np.ndarray:
        new = np.ones(len(held["token"]) + 1, bool)
        new[1:-1] = np.any([held[k][1:] != held[k][:-1] for k in _TILE], axis=0)
        return np.flatnonzero(new)

    for now in (part for batch in batches for part in _by_band(batch)):
        if held and held["band"][0] != now["band"][0]:
            yield held, bounds()
            held = {}
        held = {k: np.concatenate([held[k], v]) for k, v in now.items()} if held else now
        edges = bounds()
        if len(edges) > 2:
            yield {k: v[:edges[-2]] for k, v in held.items()}, edges[:-1]
            held = {k: v[edges[-2]:] for k, v in held.items()}
    if held:
        yield held, bounds()


def _allowed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two similar sets of n and m shingles may not share."""
    return n + m - 2 * -(-percent * (n + m) // (100 + percent))


def _chains(tile: dict[str, np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all documents of one tile whose bitmaps are clearly close enough, at most one a document."""
    n, bits = tile["n"], tile["bitmap"]
    left = np.arange(len(n))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            differ = np.bitwise_count(bits[left] ^ bits[at]).sum(axis=1)
            close = differ <= _allowed(n[left], n[at], percent) * 7 // 8
            for other in left[close]:
                yield at, other
            queue.extend(left[close])
            left = left[~close]


def _crossings(tile: dict[str, np.ndarray], edges: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """All pairs of different components within tiles that sizes and bitmaps allow."""
    n, bits, component, place = tile["n"], tile["bitmap"], tile["component"], tile["place"]
    rows = np.arange(len(n))
    group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    span = int(n.max()) * 2 + 2
    last = np.searchsorted(group * span + n, group * span + n * 100 // percent, "right")
    partners = last - rows - 1
    done = np.concatenate([[0], np.cumsum(partners)])
    first, at_once = 0, PAIRS_AT_ONCE * BITMAP_BITS // (64 * bits.shape[1])
    while first < len(n):
        stop = max(first + 1, int(np.searchsorted(done, done[first] + at_once, "right")) - 1)
        a = np.repeat(rows[first:stop], partners[first:stop])
        b = a + 1 + np.arange(len(a)) - (done[a] - done[first])
        apart = component[a] != component[b]
        a, b = a[apart], b[apart]
        # At the first shingle that two similar sets share, both have enough left to share.
        need = -(-percent * (n[a] + n[b]) // (100 + percent))
        early = (n[a] - place[a] >= need) & (n[b] - place[b] >= need)
        a, b = a[early], b[early]
        near = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= _allowed(n[a], n[b], percent)
        yield a[near], b[near]
        first = stop


def _candidates(tiles: DataFrame, nodes: DataFrame, percent: int, chains: bool) -> DataFrame:
    """Pairs of documents to verify, from one pass over the tiles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, edges in _whole_tiles(batches):
            found = []
            if chains:
                for start, stop in zip(edges[:-1], edges[1:], strict=True):
                    tile = {k: v[start:stop] for k, v in columns.items()}
                    found += [(start + a, start + b) for a, b in _chains(tile, percent)]
                found = [np.array(found, np.int64).reshape(-1, 2).T]
            else:
                found = _crossings(columns, edges, percent)
            for a, b in found:
                a, b = columns["node"][a], columns["node"][b]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    rows = tiles.join(nodes.select("node", F.col("n_shingles").alias("n"), "bitmap", F.sequence("low_band", "high_band").alias("in")), "node")
    rows = rows.withColumn("band", F.explode("in"))
    return (rows.repartition(*_TILE).sortWithinPartitions(*_TILE, "n", "node")
            .select(*_TILE, "place", "n", "node", "component", "bitmap").mapInArrow(compare, "a long, b long").distinct())


def _verified(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar, by intersecting sorted arrays."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sizes, values = shingle_sets(part)
                found = [x.tobytes() for x in np.split(values, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(found, pa.binary())], ["node", "about"])

    def similar(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([similar(x, y) for x, y in both], pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Written first, so that no task runs the Python steps before and after the joins side by side.
    about = stored(keep_ids(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids, "doc_id").mapInArrow(
        describe, "node long, about binary"), "descriptions")
    return (pairs.join(about.select(F.col("node").alias("a"), F.col("about").alias("x")), "a")
            .join(about.select(F.col("node").alias("b"), F.col("about").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(judge, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of percent / 100 or more.

    docs needs doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links, for
    every row. Letters A-Z count as lower case. A text with one to four words
    is one shingle; one without words, or null, has none and stands alone.
    Repeated rows are linked; a row without doc_id gets no component_id and
    links nothing. An empty table gives an empty result.
    """
    rows = stored(_signatures(docs, _frequent(docs), percent), "shingle-sets")
    keys = ["fp_a", "fp_b", "n_shingles"]
    kinds = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = kinds.groupBy(*keys).agg(F.min("doc_id").alias("node"))
    signed = stored(kinds.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", *keys], "left_semi")
                    .dropDuplicates(["doc_id", *keys]).withColumnRenamed("doc_id", "node").drop(*keys[:2]), "shingle-classes")

    alike = signed.select("node", F.posexplode("bands").alias("place", "token"))
    chained = stored(_candidates(_tiles(alike), signed, percent, chains=True), "chained-pairs")
    links = stored(_verified(docs, chained, percent), "chained-links")
    labels = components(links)

    every = signed.select("node", F.posexplode("tokens").alias("place", "token"))
    crossing = stored(_candidates(_tiles(every, labels), signed, percent, chains=False), "crossing-pairs")
    labels = components(links.unionByName(_verified(docs, crossing, percent)))

    groups = nodes.join(labels, "node", "left").select(*keys, F.coalesce("component", "node").alias("component_id"))
    return (rows.select("doc_id", *keys).join(groups, keys, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near copies.

    All columns are kept. Documents that share a doc_id are told apart by their
    texts, so only near copies are dropped; of rows that repeat both one stays.
    Rows without doc_id all stay.
    """
    named, key = docs.where("doc_id IS NOT NULL"), F.xxhash64("doc_id", "text")
    groups = stored(near_duplicates(named.select(key.alias("doc_id"), "text"), percent), "near-duplicate-groups")
    copies = groups.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component"), F.count("*").alias("rows"))
    first = stored(copies.join(named.select(key.alias("key"), "doc_id").distinct(), "key").groupBy("component").agg(
        F.min(F.struct("doc_id", "key", "rows")).alias("first")).select("first.key", "first.rows"), "near-duplicate-firsts")
    rows = named.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    single = keep_ids(rows, first.where("rows = 1").select("key"), "key")
    repeated = keep_ids(rows, first.where("rows > 1").select("key"), "key").dropDuplicates(["key"])
    return single.unionByName(repeated).select("row.*").unionByName(docs.where("doc_id IS NULL"))
