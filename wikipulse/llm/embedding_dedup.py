"""Near-duplicate embeddings found by counting collisions on one-dimensional projections.

Similar vectors lie close together on every line that they are projected on.  A few coarse projections deal vectors
out to cells.  In a cell, each vector looks at the windows around itself on all projections, and pairs that lie in each
other's windows on enough of them, whichever these are, are verified by their cosine.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.graph import components
from wikipulse.llm.storage import saved

TABLES, DEPTH, LINES = 6, 3, 24
BLOCK_ROWS = 1024
RECALL = 0.999


def least_collisions(lines: int, chance: float, recall: float) -> int:
    """The highest count that similar pairs still reach with probability ``recall``."""
    tail = 0.0
    for count in range(lines, 0, -1):
        tail += comb(lines, count) * chance**count * (1 - chance) ** (lines - count)
        if tail >= recall:
            return count
    return 1


def directions(dim: int, n: int, seed: int) -> np.ndarray:
    found = np.random.default_rng(seed).standard_normal((dim, n))
    return found / np.linalg.norm(found, axis=0)


def unit(column) -> np.ndarray:
    rows = np.stack([np.asarray(x, np.float64) for x in column.to_pylist()])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells(vectors: np.ndarray, gap: float) -> np.ndarray:
    """Numbers of the cells of each vector, one for each table; ``gap`` is the usual distance of similar ones on a line."""
    width = 8 * gap
    shifts = np.random.default_rng(1).random(TABLES * DEPTH)
    steps = np.floor(vectors @ directions(vectors.shape[1], TABLES * DEPTH, 2) / width + shifts).astype(np.int64)
    steps = steps.reshape(len(vectors), TABLES, DEPTH) + (1 << 19)
    return (steps[..., 0] << 40) | (steps[..., 1] << 20) | steps[..., 2]


def links_in_block(table: pa.Table, cosine: float) -> pa.Table:
    """Links among a cell's vectors, or between two blocks of a crowded cell: (id, n, near).

    ``n`` counts the vectors linked with one, ``near`` is the smallest id it reaches by the block's links.  A pair
    that shares several cells belongs to the first of them, so it is counted once.
    """
    vectors = unit(table["vector"])
    gap = sqrt((2 - 2 * cosine) / vectors.shape[1])
    places = vectors @ directions(vectors.shape[1], LINES, 3)
    window, needed = 2 * gap, least_collisions(LINES, erf(2 / sqrt(2)), RECALL)
    ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "block"))
    number, home = int(table["number"][0].as_py()), cells(vectors, gap)
    first, second = int(table["i"][0].as_py()), int(table["j"][0].as_py())
    left, right = [], []
    for start in range(0, len(ids), 256):
        stop = min(start + 256, len(ids))
        q, x = places[start:stop], places[start:]
        hits = np.zeros((len(q), len(x)), np.int8)
        for line in range(LINES):
            hits += np.abs(q[:, line, None] - x[None, :, line]) <= window
        a, b = np.nonzero(hits >= needed)
        a, b = a + start, b + start
        fresh = (a < b) & ((side[a] != side[b]) | (first == second))
        fresh &= ~(home[a, :number] == home[b, :number]).any(1)
        a, b = a[fresh], b[fresh]
        close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
        left.append(a[close])
        right.append(b[close])
    a, b = np.concatenate(left), np.concatenate(right)
    n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    near = ids.copy()
    while True:
        before = near.copy()
        np.minimum.at(near, a, before[b])
        np.minimum.at(near, b, before[a])
        if (near == before).all():
            break
    linked = n > 0
    return pa.table({"id": ids[linked], "n": n[linked].astype(np.int64), "near": near[linked]})


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest vec_id it reaches) and kept.

    Vectors are compared if their labels are equal and not null.  Equal vectors are compared once and counted as
    often as they come.  A vector that is null, zero, or holds a null or non-finite number links with nothing.
    A similar pair is missed with a probability below 0.2 %; none below ``cosine`` is linked.
    A cell with more than BLOCK_ROWS vectors is compared block by block, whole.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & sound, F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, F.xxhash64("label", vector)).alias("id"), "label", vector.alias("vector"))
    distinct = rows.where("id is not null").groupBy("id").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))

    def deal(batches):
        for batch in batches:
            found = [None] * batch.num_rows
            vectors = batch.column(3)
            sizes = np.array([len(x) for x in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for k, row in zip(at, cells(unit(vectors.take(pa.array(at))), sqrt((2 - 2 * cosine) / size))):
                    found[k] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    schema = ", ".join(f"{c} {k}" for c, k in distinct.dtypes)
    dealt = saved(distinct.mapInArrow(deal, f"{schema}, cells array<long>"), "cells")
    placed = dealt.select("id", "copies", "vector", "label", F.size("vector").alias("dim"), F.posexplode("cells").alias("number", "cell"))
    placed = placed.withColumn("key", F.xxhash64("label", "dim", "number", "cell")).drop("label", "dim", "cell")
    crowds = placed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1")
    blocks = placed.join(crowds, "key").withColumn("block", F.pmod("id", "blocks").cast("int"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = blocks.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).select("key", "i", "j", "id", "copies", "vector", "number", "block")

    def link(table):
        return links_in_block(table, cosine)

    found = saved(blocks.groupBy("key", "i", "j").applyInArrow(link, "id long, n long, near long"), "vector-links")
    groups = components(found.selectExpr("id a", "near b"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = dealt.select("id", "copies").join(links, "id", "left").join(groups, "id", "left")
    classes = classes.select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    joined = rows.select("vec_id", "id").join(classes, "id", "left")
    names = joined.where("id is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    named = joined.join(names, "component", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"))
    return named.withColumn("kept", F.expr("vec_id <=> component_id"))
