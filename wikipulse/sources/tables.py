"""Stored tables: a Spark data source format plus a root folder (or connector options).

``TableStore("s3://bucket/wiki")`` keeps each table as a Parquet folder under the
root; ``TableStore(None, fmt="org.apache.spark.sql.cassandra", options={...})``
addresses tables of a connector by name instead.  The name takes the place of ``{table}`` in the options, as in
``{"dbtable": "wiki.{table}"}``, or else is passed as the option ``table``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators.keys import events_in_range

WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


@dataclass(frozen=True)
class TableStore:
    root: str | None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def path(self, name: str) -> str | None:
        return f"{self.root.rstrip('/')}/{name}" if self.root else None

    def options_for(self, name: str) -> dict:
        if self.root:
            return self.options
        named = {k: v.replace("{table}", name) if isinstance(v, str) else v for k, v in self.options.items()}
        return named if named != self.options else {**self.options, "table": name}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options_for(name))
        path = self.path(name)
        return reader.load(path) if path else reader.load()

    def write(self, df: DataFrame, name: str, mode: str = "append", partition_by=None, options=None) -> None:
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}")
        writer = df.write.format(self.fmt).options(**self.options_for(name)).options(**(options or {})).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name)
        writer.save(path) if path else writer.save()


def read_table(
    spark: SparkSession,
    store: TableStore,
    name: str,
    since: datetime | str | None = None,
    until: datetime | str | None = None,
) -> DataFrame:
    """Scan a stored table, optionally restricted to ``since <= event_time < until``."""
    return events_in_range(store.read(spark, name), since, until)


def write_table(df: DataFrame, store: TableStore, name: str, mode: str = "append") -> None:
    """Save a batch result, honouring ``mode``: overwrite replaces, append adds."""
    store.write(df, name, mode=mode)


def file_system(spark: SparkSession, path: str):
    """The cluster's file system for a path, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system layer."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)
