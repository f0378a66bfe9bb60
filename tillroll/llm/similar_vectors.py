"""Near-duplicate vectors, by a forest of random-projection trees.

Each tree halves the space again and again at random directions. Of a few directions the one with the fewest
vectors near its cut is taken. A vector near a cut goes to both sides, but only at the first such cut, so a
tree has each vector twice at most, however deep it is. Links that one tree cuts apart are found by others.
Vectors that meet in a leaf are compared exactly. A pair that meets in several leaves counts only in the first of them, so leaves report
a number of links for each vector, never the pairs, and a few links that hold its group together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import Steps
from tillroll.sources.tables import read_source

LEAST_COSINE = 0.9
TREES, DIRECTIONS, LEAF_VECTORS = 6, 12, 1500
#: Half the width of the strip whose vectors go to both sides of a cut.
OVERLAP = 0.06
#: The trees are fitted on about so many vectors; all are then sorted into their leaves.
SAMPLE_VECTORS = 20_000
#: A fuller leaf is compared block by block in tasks of its own.
BLOCK_VECTORS = 20_000


class Node(NamedTuple):
    """A cut with its two sides, or a leaf if there is no direction."""

    leaf: int
    direction: np.ndarray | None = None
    cut: float = 0.0
    below: Node | None = None
    above: Node | None = None


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors in the whole embeddings table."""
    return similar_vectors(read_source(spark, f"{folder}/embeddings.parquet"))


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least 0.9 and group them by their links.

    `vectors` has vec_id and embedding (a list of numbers). Returns one row per input row: vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links lead to) and kept (whether that is
    the vector itself). Vectors that are null, empty or zero, or hold a null, NaN or infinity, are linked with
    nothing, and so are rows without vec_id. Vectors of different lengths are never linked. Equal vectors are
    compared once and count as often as they occur.
    """
    # Vectors travel as precise as they came; cosines are computed in double precision.
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    vectors = vectors.select("vec_id", F.col("embedding").cast(f"array<{number}>").alias("embedding"))
    steps = Steps(vectors.sparkSession)
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    distinct = steps.save(sound.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    count = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(count // SAMPLE_VECTORS + 1)) == 0).select("embedding").limit(2 * SAMPLE_VECTORS)
    forest = _forest([np.array(row.embedding) for row in sample.toLocalIterator()], count)

    sorted_in = steps.save(
        distinct.mapInArrow(lambda batches: _sort_in(batches, forest), f"first_id long, copies long, embedding array<{number}>, leaves array<int>"),
        "leaves-of-vectors",
    )
    placed = sorted_in.withColumn("leaf", F.explode("leaves")).withColumn("size", F.size("embedding"))
    blocks = placed.groupBy("leaf", "size").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    placed = placed.join(blocks, ["leaf", "size"]).withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = placed.drop("blocks", "other").groupBy("leaf", "size", "low", "high").applyInArrow(_compare, "first_id long, links long, root long")
    found = steps.save(found, "leaf-links")
    steps.drop("leaves-of-vectors")

    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    copies = sound.join(distinct, "embedding").join(links, "first_id", "left").select(
        "vec_id", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    copies = steps.save(copies, "vector-links")
    steps.drop("distinct-vectors")
    groups = connected_components(found.selectExpr("first_id AS a", "root AS b").union(copies.selectExpr("vec_id AS a", "first_id AS b")))
    steps.drop("leaf-links")
    per_id = copies.groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    return (
        vectors.select("vec_id").join(per_id, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _forest(sample: list[np.ndarray], count: int) -> list[Node]:
    """Trees whose leaves get about 1,500 of `count` vectors, or 20 of the sample if that is more."""
    width = max(map(len, sample), default=1)
    rows = np.array([np.pad(row / np.abs(row).max(), (0, width - len(row))) for row in sample]).reshape(-1, width)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    enough = max(20, LEAF_VECTORS * len(rows) / max(count, 1))
    random = np.random.default_rng(11)
    leaves = iter(range(2**31 - 1))

    def grow(rows: np.ndarray) -> Node:
        if len(rows) <= enough:
            return Node(next(leaves))
        best = None
        for direction in random.normal(size=(DIRECTIONS, width)):
            direction /= np.linalg.norm(direction)
            along = np.sort(rows @ direction)
            middle = along[len(along) // 4 : -(len(along) // 4)]
            cut = random.choice(middle)
            near = np.searchsorted(along, cut + OVERLAP) - np.searchsorted(along, cut - OVERLAP)
            if best is None or near < best[0]:
                best = near, direction, cut
        near, direction, cut = best
        along = rows @ direction
        below, above = rows[along < cut], rows[along >= cut]
        if max(len(below), len(above)) > 0.9 * len(rows):
            return Node(next(leaves))
        return Node(-1, direction, float(cut), grow(below), grow(above))

    return [grow(rows) for _ in range(TREES)]


def _unit(embeddings: pa.ListArray) -> np.ndarray:
    """Vectors of one length, scaled to a norm of 1."""
    rows = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(embeddings), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sort_in(batches: Iterator[pa.RecordBatch], forest: list[Node]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        embeddings = batch["embedding"]
        leaves: list[list[int]] = [[] for _ in range(len(embeddings))]
        lengths = embeddings.value_lengths().to_numpy()

        def descend(node: Node, members: np.ndarray, rows: np.ndarray, single: np.ndarray, leaves: list[list[int]] = leaves) -> None:
            if node.direction is None:
                for member in members.tolist():
                    leaves[member].append(node.leaf)
            elif len(members):
                width = min(rows.shape[1], len(node.direction))
                along = rows[:, :width] @ node.direction[:width] - node.cut
                both = single & (np.abs(along) < OVERLAP)
                for side, inside in ((node.below, both | (along < 0)), (node.above, both | (along >= 0))):
                    descend(side, members[inside], rows[inside], (single & ~both)[inside])

        for length in np.unique(lengths):
            members = np.flatnonzero(lengths == length)
            rows = _unit(embeddings.take(pa.array(members)))
            for tree in forest:
                descend(tree, members, rows, np.ones(len(members), bool))
        columns = [batch["first_id"], batch["copies"], batch["embedding"], pa.array(leaves, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["first_id", "copies", "embedding", "leaves"])


def _compare(table: pa.Table) -> pa.Table:
    """Links within a leaf or between two of its blocks: number for each vector, and its group's root."""
    ids, copies, block = (table[name].to_numpy() for name in ("first_id", "copies", "block"))
    rows, leaf = _unit(table["embedding"].combine_chunks()), table["leaf"][0].as_py()
    two_blocks = table["low"][0] != table["high"][0]
    earlier = [[other for other in leaves if other < leaf] for leaves in table["leaves"].to_pylist()]
    names = {other: k for k, other in enumerate(sorted({other for others in earlier for other in others}))}
    shared = np.zeros((len(ids), len(names)), np.float32)
    for k, others in enumerate(earlier):
        shared[k, [names[other] for other in others]] = 1

    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), 256):
        part = slice(start, start + 256)
        linked = rows[part] @ rows.T >= LEAST_COSINE
        linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
        if two_blocks:
            linked &= block[part, None] != block
        for k in np.flatnonzero(linked.any(axis=1)).tolist():
            joined = np.unique(np.append(group[linked[k]], group[start + k]))
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        new = linked & (shared[part] @ shared.T == 0)
        links[part] = new @ copies
    roots = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(roots, group, ids)
    return pa.table({"first_id": ids, "links": links, "root": roots[group]})
