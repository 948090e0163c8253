"""Groups of similar items from shared keys, without listing every pair inside a group.

Similar items share at least one key.  In each of a few rounds, every item is first compared with one other
item, the one that stands for most of its keys; what that links forms groups.  Only items that share a key but
still lie in different groups are then compared one by one, so every link between groups is found while a
group of n mutual copies costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.graph import components
from wikipulse.llm.storage import saved


ROUNDS = 2


def shared_keys(buckets: DataFrame) -> DataFrame:
    """Rows of ``buckets(key, id, size, stored, at)`` whose key several items hold, at least one of them stored.

    There is a row for each key of an item, with the key's place ``at`` among them.

    Keys are reduced to their two extremes before the join, so a key with a large share of all rows is never
    gathered in one place.  Of keys held by just the same items, as the words of a quoted passage are, only the one
    that comes first in these items is returned, with ``n``, the number of such keys.
    """
    ends = buckets.where("stored").groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("size").alias("own"), F.min("at").alias("place"))
    others = saved(buckets.join(ends, "key").where("first <> id or last <> id"), "held-keys")
    single = others.where("first = last").selectExpr("key", "first id", "own size", "true stored", "place at")
    rows = others.select("key", "id", "size", "stored", "at").union(single).distinct()

    code = F.xxhash64("id", "size", "stored")
    held = rows.groupBy("key").agg(
        F.min("id").alias("least"), F.max("id").alias("most"), F.sum("at").alias("at"), F.count("*").alias("rows"),
        F.sum(F.shiftright(code, 32)).alias("high"), F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    alike = held.groupBy("least", "most", "rows", "high", "low").agg(F.min_by("key", "at").alias("key"), F.count("*").alias("n"))
    return rows.join(alike.select("key", "n"), "key")


def split_keys(shared: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Rows of keys held in more than one group, with each key's ``pivot``, a stored item, and the pivot's group ``home``.

    The pivot of a key is the holder with the least ``at``.  Changed copies have keys of their own, which come before
    the shared ones if rare keys are first, so this is the text they were made from rather than another changed copy.
    Of equal ones a seeded hash of the items picks it, so keys with common holders tend to have the same pivot.
    """
    placed = shared.withColumn("component", F.col("id"))
    if groups:
        placed = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    pivot = F.min(F.when(F.col("stored"), F.struct("at", F.xxhash64("id", F.lit(turn)), "id", "component")))
    ends = placed.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d"), pivot.alias("pivot"))
    return placed.join(ends.where("c <> d").selectExpr("key", "pivot.id pivot", "pivot.component home"), "key")


def similar_groups(shared: DataFrame, linked: Callable[[DataFrame], DataFrame], close: str, marks: DataFrame | None = None, rounds: int = ROUNDS) -> DataFrame:
    """(id, component) of every item linked with another one.

    ``shared`` is the saved result of :func:`shared_keys`; two items are compared if they share a key that is stored for the
    smaller one.  ``close`` is an SQL condition on the sizes ``s`` and ``t`` (s <= t) and the places ``i`` and ``j`` (the
    ``at`` of both) that linked items meet for the first key they share; with
    ``marks(id, marks)`` it may also compare the items' marks ``x`` and ``y``.  ``linked`` takes distinct pairs (a, b) and
    returns those that are similar.
    """
    tried, stars, groups = [], [], None
    for turn in range(rounds):
        met = split_keys(shared, groups, turn).where("component <> home").groupBy(F.col("id").alias("b"), F.col("pivot").alias("a")).agg(F.sum("n").alias("n"))
        tried.append(saved(met.groupBy("b").agg(F.max(F.struct("n", "a")).alias("best")).selectExpr("best.a a", "b"), "first-pairs"))
        stars.append(saved(linked(tried[-1]), "first-links"))
        groups = saved(components(reduce(DataFrame.union, stars)), "first-groups")

    split = split_keys(shared, groups, rounds)
    placed = saved(split.join(marks, "id") if marks else split.withColumn("marks", F.lit(None)), "split-keys")
    left = placed.where("stored").selectExpr("key", "id a", "size s", "at i", "component c", "marks x")
    right = placed.selectExpr("key", "id b", "size t", "at j", "component d", "marks y")
    rest = left.join(right, "key").where(f"c <> d and (s < t or s = t and a < b) and {close}").select("a", "b").distinct()
    both = reduce(DataFrame.union, [x for pairs in tried for x in (pairs, pairs.select("b", "a"))])
    return components(reduce(DataFrame.union, [*stars, linked(saved(rest.join(both, ["a", "b"], "left_anti"), "other-pairs"))]))
