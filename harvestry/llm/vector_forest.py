"""Near-duplicate vectors by a forest of random projection trees.

Each tree splits the vectors by their position along random directions, at the
median, and lets those near the cut go both ways. Vectors are compared exactly
within the leaves, and the links of all trees are united.

Groups too large for one task are first split on the cluster, by directions and cut
points computed over all their rows; each task then goes on splitting its own part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.components import components
from harvestry.llm.storage import stored
from harvestry.llm.vectors import is_finite, matrix

TREES = 8
LEAF_ROWS = 256
TASK_ROWS = 8192
SPILL = 0.015
LEVELS = 40
# Groups are split only if that leaves at most this share of their pairs to compare. Vectors
# that lie close together mostly go both ways, so splitting them would multiply the work.
WORTH = 0.9


def _direction(length: int, *seed: int) -> np.ndarray:
    """A random unit vector that depends on the seed alone."""
    x = np.random.default_rng([17, *seed]).normal(size=length)
    return x / np.linalg.norm(x)


def _leaves(unit: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Rows of each leaf of one tree over unit vectors."""
    todo, step = [np.arange(len(unit))], 0
    while todo:
        rows, step = todo.pop(), step + 1
        if len(rows) > LEAF_ROWS:
            place = unit[rows] @ _direction(unit.shape[1], seed, step)
            middle = np.median(place)
            parts = [rows[place <= middle + SPILL], rows[place >= middle - SPILL]]
            if sum(len(part) ** 2 for part in parts) < WORTH * len(rows) ** 2:
                todo += parts
                continue
        yield rows


def _close(unit: np.ndarray, leaves: Iterable[np.ndarray], least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that share a leaf and whose cosine is at least `least`, each once, a strip of rows at a time.

    Pairs that meet in several leaves are marked in one matrix of a byte a pair, so the
    memory needed depends on the number of rows alone, not on how many of them are close.
    """
    found = np.zeros((len(unit), len(unit)), dtype=bool)
    for rows in leaves:
        for first in range(0, len(rows), LEAF_ROWS):
            strip = rows[first:first + LEAF_ROWS]
            found[np.ix_(strip, rows)] |= unit[strip] @ unit[rows].T >= least
    for first in range(0, len(unit), LEAF_ROWS):
        # The product may round differently either way round, so a link counts if either is found.
        strip = found[first:first + LEAF_ROWS, first:] | found[first:, first:first + LEAF_ROWS].T
        a, b = np.nonzero(strip)
        yield first + a[a < b], first + b[a < b]


def _place(level: int) -> Column:
    """Where each vector lies along its tree's direction at this level."""

    def project(tree: pa.Array, vectors: pa.Array) -> pa.Array:
        trees, out = tree.to_numpy(), np.zeros(len(tree))
        lengths = np.diff(vectors.offsets.to_numpy())
        for length in np.unique(lengths):
            unit = matrix(vectors.filter(pa.array(lengths == length)))
            ways = np.stack([_direction(int(length), t, level, 1) for t in range(TREES)])
            out[lengths == length] = (unit * ways[trees[lengths == length]]).sum(axis=1)
        return pa.array(out)

    return F.arrow_udf(project, "double")("tree", "unit")


def _dealt(kinds: DataFrame) -> DataFrame:
    """Split each tree's cells (label, length, tree, cell) until they are small enough for a task.

    Cells that directions do not make smaller are cut into blocks, and each pair
    of blocks is compared as a whole. Vectors join only to be placed and compared:
    what is stored at each level is where they belong.
    """
    cell, vector = ["label", "length", "tree", "cell"], ["label", "length", "node", "mark"]
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    points = kinds.select(*vector, trees).withColumn("cell", F.lit("")).withColumn("done", F.lit(False))
    for level in range(LEVELS):
        large = points.where("NOT done").groupBy(*cell).agg(F.count("*").alias("rows")).where(F.col("rows") > TASK_ROWS)
        large = stored(large.drop("rows"), "large-cells")
        if large.isEmpty():
            break
        placed = stored(points.join(large, cell, "left_semi").join(kinds, vector).withColumn(
            "place", _place(level)).drop("unit"), "placed-vectors")
        cuts = placed.groupBy(*cell).agg(F.percentile_approx("place", 0.5).alias("cut"))
        low, high = F.col("place") <= F.col("cut") + SPILL, F.col("place") >= F.col("cut") - SPILL
        cuts = placed.join(cuts, cell).groupBy(*cell, "cut").agg(
            (F.pow(F.count_if(low), F.lit(2)) + F.pow(F.count_if(high), F.lit(2))
             < WORTH * F.pow(F.count("*"), F.lit(2))).alias("worth"))
        sides = F.array_compact(F.array(F.when(low, F.lit("0")), F.when(high, F.lit("1"))))
        split = placed.join(cuts, cell).withColumn("side", F.explode(F.when(F.col("worth"), sides).otherwise(F.array(F.lit("")))))
        split = split.select(*vector, "tree", F.concat("cell", "side").alias("cell"), (~F.col("worth")).alias("done"))
        points = stored(points.join(large, cell, "left_anti").select(split.columns).unionByName(split), "split-cells")
    blocks = points.groupBy(*cell).agg(F.ceil(F.count("*") / TASK_ROWS).alias("blocks"))
    return (points.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .join(kinds, vector))


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least `least`.

    vectors needs vec_id, embedding and label; other columns are ignored. Returns
    for every row vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id). Rows with a null
    label and vectors that are null, zero or hold null or non-finite components
    link with nothing. Equal vectors are compared once, so many copies cost no
    more than one; repeated rows are copies. A row without vec_id has no links and
    no component. The forest may miss a few links, never invents one.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                    F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
            .withColumn("norm", norm).where("norm > 0"))
    kinds = stored(rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("norm").alias("norm")), "vector-kinds")
    # Ids may repeat, so a vector is known by its id and a hash of its components.
    units = kinds.select("label", F.size("vector").alias("length"), "node", F.xxhash64("vector").alias("mark"),
                         F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        unit, node = matrix(group.column("unit")), group.column("node").to_numpy()
        whole = group.column("blocks")[0].as_py() > 1
        leaves = [np.arange(len(unit))] if whole else _leaves(unit, group.column("tree")[0].as_py())
        for first, second in _close(unit, leaves, least):
            a, b = node[first], node[second]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    links = stored(_dealt(units).groupBy("label", "length", "tree", "cell", "i", "j").applyInArrow(
        compare, "a long, b long").distinct(), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = kinds.select("node", "copies")
    linked = both.join(copies, F.col("b") == F.col("node")).groupBy("a").agg(F.sum("copies").alias("others"))
    known = (kinds.join(linked, F.col("node") == F.col("a"), "left").join(components(links), "node", "left")
             .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    found = rows.join(known, ["label", "vector"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
                            "kept", F.col("vec_id") == F.col("component_id"))
