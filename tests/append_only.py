"""A data source for tests: a store found by its options, which adds rows to a table and can do nothing else to it."""

import glob
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import from_arrow_schema


class AppendOnlyStore(DataSource):
    @classmethod
    def name(cls):
        return "append_only"

    def _folder(self):
        assert self.options["user"] == "made up", "every call needs the caller's options"
        return os.path.join(self.options["place"], "tables", self.options["table"])

    def schema(self):
        return from_arrow_schema(pq.read_schema(glob.glob(f"{self._folder()}/*")[0]))

    def reader(self, schema):
        return Reader(self._folder())

    def writer(self, schema, overwrite):
        assert not overwrite, "this store takes appends only"
        return Writer(self._folder())


class Reader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def partitions(self):
        return [InputPartition(x) for x in sorted(glob.glob(f"{self.folder}/*"))]

    def read(self, partition):
        yield from pq.read_table(partition.value).to_batches()


class Writer(DataSourceArrowWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, iterator):
        batches = list(iterator)
        if batches:
            os.makedirs(self.folder, exist_ok=True)
            pq.write_table(pa.Table.from_batches(batches), f"{self.folder}/{uuid.uuid4().hex}.parquet")
        return WriterCommitMessage()
