"""Intermediate tables in the cluster's shared folder, so that lost executors cost no finished work."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.session import new_work_dir
from wikipulse.sources.tables import file_system

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside, and as it was before at the end."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside hands rows to Python functions in batches of about BATCH_BYTES, or one row if that is larger.

    Spark's own limit is 10,000 rows or 64 MB.  A batch of whole texts or sets of that size is held several times over, by
    the executor and by each of its Python workers.  The session's setting is put back at the end.
    """
    with setting(spark, BATCH_SETTING, str(BATCH_BYTES)):
        yield


@contextmanager
def dense_files(spark: SparkSession) -> Iterator[None]:
    """Tables of texts that are saved inside take less room on the disk, for a little more work."""
    with setting(spark, CODEC_SETTING, "zstd"):
        yield


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start from the files."""
    path = new_work_dir(df.sparkSession, label)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(steps: Callable[[], DataFrame], spark: SparkSession, label: str) -> DataFrame:
    """Save the table that ``steps`` returns, then remove the tables that were saved on the way to it.

    All of it runs in :func:`small_batches`.
    """
    outer, passing = _passing.get(), []
    _passing.set(passing)
    try:
        with small_batches(spark):
            result = steps()
            _passing.set(outer)
            return saved(result, label)
    finally:
        _passing.set(outer)
        for path in passing:
            files, folder = file_system(spark, path)
            files.delete(folder, True)


FILTER_WORDS = 1 << 20


def row_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (8 MB) over the 64-bit hashes in the only column of ``ids``.

    :func:`may_hold` is true for every one of them, and for few others while the ids are fewer than
    the 2**26 bits; with more of them it only lets more rows pass.
    """
    slot = F.pmod(F.col(ids.columns[0]), F.lit(FILTER_WORDS * 64))
    bits = ids.select((slot / 64).cast("int").alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
    rows = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    out = np.zeros(FILTER_WORDS, np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = np.mod(ids, FILTER_WORDS * 64)
    return (bitmap[slot // 64] >> (slot % 64).astype(np.uint64)) & np.uint64(1) == 1
