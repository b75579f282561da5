"""A target that takes only small writes, with exports that are visible as a whole or not at all.

Spark's own writers can't limit what one write holds, nor hide a target's rows until all are there.  This
data source can.  Every task writes batches of a few rows into a folder of the run, and a manifest, put in
place at the end, makes them visible together.  A failed run removes its folder::

    register(spark)
    df.write.format("parts").option("rows", 10).mode("append").save("hdfs:///exports/logs")
    spark.read.format("parts").schema(with_write_id(df.schema)).load("hdfs:///exports/logs")

A named run (option ``run``) replaces what an earlier one of that name has made visible.  ``stream_writer`` names
runs by their micro-batch, so that a batch repeated after a stop doesn't double its rows.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

# Ship the data source to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRITE_ID = "write_id"
BATCHES_READ = 1000


@dataclass
class Written(WriterCommitMessage):
    file: str


@dataclass
class Part(InputPartition):
    file: str


class PartsWriter(DataSourceArrowWriter):
    def __init__(self, path: str, rows: int, name: str | None = None):
        self.path, self.rows, self.run = path.rstrip("/"), rows, uuid.uuid4().hex
        self.name = name or self.run

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        name = f"{self.run}/{uuid.uuid4().hex}.arrow"  # another one for each attempt of a task
        store.create_dir(f"{root}/{self.run}")
        written, out = 0, None
        with store.open_output_stream(f"{root}/{name}") as target:
            for batch in iterator:
                for start in range(0, len(batch), self.rows):
                    few = batch.slice(start, self.rows)
                    ids = pa.array([f"{name[len(self.run) + 1 : -6]}-{written}"] * len(few), pa.string())
                    few = pa.RecordBatch.from_arrays([*few.columns, ids], names=[*few.schema.names, WRITE_ID])
                    out = out or pa.ipc.new_stream(target, few.schema)
                    out.write_batch(few)
                    written += 1
            if out:
                out.close()
        return Written(name if written else "")

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        files = [m.file for m in messages if m and m.file]
        store.create_dir(f"{root}/{self.run}")
        with store.open_output_stream(f"{root}/{self.run}/manifest") as out:
            out.write(json.dumps(files).encode())
        store.move(f"{root}/{self.run}/manifest", f"{root}/{self.name}.json")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{root}/{self.run}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.run}")  # made by this run alone


class PartsReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def partitions(self) -> list[Part]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        manifests = [f.path for f in found if f.path.endswith(".json")]
        return [Part(name) for m in manifests for name in json.loads(store.open_input_file(m).read())] or [Part("")]

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        if partition.file:
            store, root = fs.FileSystem.from_uri(self.path)
            with store.open_input_stream(f"{root}/{partition.file}") as source:
                batches = iter(pa.ipc.open_stream(source))
                while some := list(islice(batches, BATCHES_READ)):
                    yield from pa.Table.from_batches(some).combine_chunks().to_batches()


class Parts(DataSource):
    @classmethod
    def name(cls) -> str:
        return "parts"

    def writer(self, schema: T.StructType, overwrite: bool) -> PartsWriter:
        if overwrite:
            raise ValueError("exports are added to a target; choose another folder to start anew")
        return PartsWriter(self.options["path"], int(self.options.get("rows", 10)), self.options.get("run"))

    def reader(self, schema: T.StructType) -> PartsReader:
        return PartsReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to ``spark`` and to the active session, where Spark looks formats up."""
    for session in (spark, SparkSession.getActiveSession()):
        try:
            if session is not None:
                session.dataSource.register(Parts)
        except AnalysisException as known:
            if known.getCondition() != "DATA_SOURCE_ALREADY_EXISTS":
                raise


def stream_writer(path: str, rows: int = 10) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that adds each micro-batch to ``path`` in writes of at most ``rows`` rows, a short
    tail too.  A task's writes follow each other in one file, so their number costs little."""

    def write(batch: DataFrame, batch_id: int) -> None:
        register(batch.sparkSession)
        batch.write.format("parts").option("rows", rows).option("run", f"batch-{batch_id}").mode("append").save(path)

    return write


def with_write_id(schema: T.StructType) -> T.StructType:
    """The schema of exported rows when they are read back: ``write_id`` names the write that brought a row."""
    return T.StructType([*schema.fields, T.StructField(WRITE_ID, T.StringType())])
