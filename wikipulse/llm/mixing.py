"""Mixing sources to target weights by budgets that flow down a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def share_out(amount: float, weights: Mapping, capacity: Mapping) -> dict:
    """Split an amount by weight; what one member can't take goes to the others by their weights."""
    shares = dict.fromkeys(weights, 0.0)
    open_ = {k for k in weights if weights[k] > 0 and capacity[k] > 0}
    while open_ and amount > 0:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if shares[k] + amount * weights[k] / total >= capacity[k]}
        if not full:
            for k in open_:
                shares[k] += amount * weights[k] / total
            break
        for k in full:
            amount -= capacity[k] - shares[k]
            shares[k] = capacity[k]
        open_ -= full
    return shares


def budgets(supply: Mapping[tuple, int], total: float, max_epochs: float, weight) -> dict[tuple, float]:
    """Tokens for each leaf, from the root down.

    ``supply`` has the tokens of each leaf by its path, ``weight(path, tokens)`` the weight of a node among its
    siblings.  A leaf gives at most ``max_epochs`` times its supply.  Its shortage stays with its siblings
    as long as their parent can fill it, and only then goes to the parent's siblings.
    """
    tokens: dict[tuple, int] = {}
    children: dict[tuple, set] = {}
    for path, n in supply.items():
        for depth in range(len(path) + 1):
            tokens[path[:depth]] = tokens.get(path[:depth], 0) + n
            if depth:
                children.setdefault(path[: depth - 1], set()).add(path[:depth])
    out, nodes = {}, [((), min(total, tokens.get((), 0) * max_epochs))]
    while nodes:
        node, amount = nodes.pop()
        below = sorted(children.get(node, ()))
        if below:
            weights = {k: weight(k, tokens[k]) for k in below}
            nodes += share_out(amount, weights, {k: tokens[k] * max_epochs for k in below}).items()
        elif node:
            out[node] = amount
    return out


def word_count(text: Column) -> Column:
    """Words of a text, by its ASCII white space; 0 for null or empty."""
    gaps = F.length(text) - F.length(F.translate(text, " \n\t", ""))
    return F.when(F.length(text) > 0, gaps + 1).otherwise(0).cast("long")


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    total_share: float = 1.0,
    weights: Mapping[tuple, float] | None = None,
    temperature: float = 0.7,
    max_epochs: float = 2.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen documents with ``epoch``, from 0: a document comes once for each epoch that holds it.

    ``levels`` names the tree's levels from the top, each with the column that gives a document's node; a null
    one counts as ''.  ``weights`` has target weights of nodes among their siblings, by path; other nodes weigh
    their tokens to the power ``temperature``, which lifts small sources.  The mix has ``total_share`` times the
    tokens of all documents.  Each epoch orders a leaf anew by a seeded hash; a leaf takes whole epochs and then
    documents of the next until its budget is reached, which the last one may exceed.  Texts without words
    come along free.  Leaves are collected on the driver, documents never are.
    """
    documents = documents.drop("epoch")
    session, names = documents.sparkSession, list(documents.columns)
    path = F.array(*(F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()))
    size = word_count(F.col("text")) if tokens is None else tokens
    sized = documents.select(F.struct(*names).alias("row"), path.alias("path"), size.alias("size"), F.xxhash64(*(c for c in names if c in ("doc_id", "text"))).alias("code"))
    supply = {tuple(r["path"]): r["n"] or 0 for r in sized.groupBy("path").agg(F.sum("size").alias("n")).collect()}
    given = weights or {}
    found = budgets(supply, total_share * sum(supply.values()), max_epochs, lambda k, n: given.get(k, n**temperature))
    plan = []
    for leaf, amount in found.items():
        whole = int(amount / supply[leaf] + 1e-9) if supply[leaf] else 1
        plan.append((list(leaf), whole, float(max(0.0, amount - whole * supply[leaf]))))
    leaves = session.createDataFrame(plan, "path array<string>, whole int, rest double")

    order = F.xxhash64("code", "whole", F.lit(seed))
    placed = sized.join(F.broadcast(leaves), "path").withColumn("order", order).withColumn("bin", F.shiftrightunsigned("order", 52))
    bins = placed.where("rest > 0").groupBy("path", "rest", "bin").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("bin")) - F.col("n")
    cuts = bins.withColumn("before", before).where("before < rest and before + n >= rest").groupBy("path").agg(F.min("bin").alias("cut"), F.min_by("before", "bin").alias("before"))
    placed = placed.join(F.broadcast(cuts), "path", "left")  # a row for each leaf at most

    turn = F.sum("size").over(Window.partitionBy("path").orderBy("order", "code").rowsBetween(Window.unboundedPreceding, -1))
    last = placed.where("bin = cut").withColumn("start", F.col("before") + F.coalesce(turn, F.lit(0))).where("start < rest")
    last = last.select("row", F.col("whole").alias("epoch"))
    early = F.col("whole") + F.when(F.col("bin") < F.col("cut"), 1).otherwise(0)
    repeats = placed.select("row", F.explode(F.when(early > 0, F.sequence(F.lit(0), early - 1))).alias("epoch"))
    return repeats.union(last).select("row.*", "epoch")
