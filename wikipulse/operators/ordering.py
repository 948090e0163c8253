"""The preceding row's values within a group, by a total order, without hot-group tasks.

A plain ``lag`` over ``Window.partitionBy(group)`` sorts each group in one task,
so a page holding a large share of all edits becomes one huge task that adaptive
execution cannot split.  Here each group is cut into time chunks:

1. ``lag`` runs inside each (group, chunk), which bounds the work per task;
2. a partial aggregate keeps the last row of every (group, chunk), one small row
   per chunk (``max_by`` merges map-side, so hot groups do not skew it);
3. a ``lag`` over those chunk summaries hands each chunk the last row of the
   chunk before it, and a join on the (group, chunk) key delivers it to the
   chunk's first row.  The big side is already partitioned on that key by step
   1, so only the summaries are shuffled for the join.

The result equals a single ``lag`` over the whole group.  Rows equal in every
ordering column are ordered by their remaining columns, identically in steps 1
and 2, so the order is total and the chain of predecessors is consistent; rows
equal in all columns are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Chunk number for rows without a time: below every real chunk, matching the
# ascending nulls-first order of the time column.
_NO_TIME_CHUNK = -(2**62)


def _non_null_key(df: DataFrame, name: str, i: int) -> list[Column]:
    """A null-free stand-in for a grouping column: (value or default, is-null flag)."""
    dtype = df.schema[name].dataType
    default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
    return [F.coalesce(F.col(name), default).alias(f"_k{i}"), F.col(name).isNull().alias(f"_n{i}")]


def chunk_keys(
    df: DataFrame, group_cols: Sequence[str], time_col: str, chunk_seconds: int = 3600
) -> tuple[DataFrame, list[str]]:
    """Add null-free group key columns and the time chunk ``_chunk``; returns the frame and key names."""
    keys: list[Column] = []
    for i, g in enumerate(group_cols):
        keys.extend(_non_null_key(df, g, i))
    key_names = [n for i in range(len(group_cols)) for n in (f"_k{i}", f"_n{i}")]
    chunk = F.coalesce(
        F.expr(f"unix_micros(CAST(`{time_col}` AS TIMESTAMP)) div {int(chunk_seconds) * 1_000_000}"),
        F.lit(_NO_TIME_CHUNK).cast("bigint"),
    )
    return df.select("*", *keys, chunk.alias("_chunk")), key_names


def full_order(columns: Sequence[str], group_cols, order_cols, tiebreak=None) -> list[str]:
    """Ordering columns followed by the tie-breaking ones (default: every other column)."""
    if tiebreak is None:
        tiebreak = [c for c in columns if c not in order_cols and c not in group_cols]
    return list(order_cols) + list(tiebreak)


def lag_in_chunks(keyed: DataFrame, key_names, order: Sequence[str], value_cols) -> DataFrame:
    """Step 1: ``_first`` flags each chunk's first row; ``_lag_<v>`` is the predecessor inside the chunk."""
    in_chunk = Window.partitionBy(*key_names, "_chunk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return keyed.select(
        "*",
        F.lag(F.lit(1)).over(in_chunk).isNull().alias("_first"),
        *[F.lag(v).over(in_chunk).alias(f"_lag_{v}") for v in value_cols],
    )


def chunk_last(keyed: DataFrame, key_names, order: Sequence[str], value_cols) -> DataFrame:
    """Step 2: the last row's values of every chunk, ``(keys, _chunk, _last)``, as a partial aggregate."""
    order_key = F.struct(*[F.col(c) for c in order])
    return keyed.groupBy(*key_names, "_chunk").agg(
        F.max_by(F.struct(*[F.col(v) for v in value_cols]), order_key).alias("_last")
    )


def carry_forward(last: DataFrame, key_names) -> DataFrame:
    """Step 3: each chunk gets ``_carry``, the last row of the preceding chunk of its group."""
    by_group = Window.partitionBy(*key_names).orderBy("_chunk")
    return last.select(*key_names, "_chunk", F.lag("_last").over(by_group).alias("_carry"))


def apply_carry(lagged: DataFrame, carried: DataFrame, key_names, value_cols, prefix: str, keep) -> DataFrame:
    """Join the carries onto chunk rows; a chunk's first row takes the carry as its predecessor."""
    joined = lagged.join(carried, on=[*key_names, "_chunk"], how="left")
    prev = [
        F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}")).alias(prefix + v)
        for v in value_cols
    ]
    return joined.select(*[F.col(c) for c in keep], *prev)


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    time_col: str,
    chunk_seconds: int = 3600,
    prefix: str = "prev_",
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the preceding row of the group.

    Rows are ordered by ``order_cols`` ascending, nulls first; ``order_cols[0]``
    must be ``time_col``, which also defines the chunks.  The first row of a
    group gets null.  There is no time limit on how far back the predecessor is.  Ties
    in ``order_cols`` are broken by ``tiebreak`` (default: every other column,
    in frame order), also ascending with nulls first.
    """
    if not order_cols or order_cols[0] != time_col:
        raise ValueError("the first ordering column must be the time column")
    original = df.columns
    order = full_order(original, group_cols, order_cols, tiebreak)
    keyed, key_names = chunk_keys(df, group_cols, time_col, chunk_seconds)
    lagged = lag_in_chunks(keyed, key_names, order, value_cols)
    carried = carry_forward(chunk_last(keyed, key_names, order, value_cols), key_names)
    return apply_carry(lagged, carried, key_names, value_cols, prefix, original)
