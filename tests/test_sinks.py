"""Sinks: per-batch writes are idempotent and flushes hold at most the requested rows."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from tidemark.session import scratch_path
from tidemark.sources import sinks
from tidemark.streaming import ingest


def test_batched_writer_is_idempotent_and_small(spark):
    df = spark.range(0, 95).selectExpr("id", "cast(id % 7 as string) as k").repartition(3)
    path = scratch_path(spark, "batched-test")
    write = sinks.batched_writer(path, max_rows=10)
    write(df, 0)
    write(df, 0)  # the same batch replayed after a restart
    write(df.limit(5), 1)
    back = sinks.read_batched(spark, path, df.schema)
    assert back.count() == 100
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/batch=*/*.parquet")]
    assert max(sizes) <= 10 and sum(sizes) == 100


def test_changelog_keeps_last_value_per_key(spark):
    path = scratch_path(spark, "changelog-test")
    write = ingest.changelog_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "word string, n long"), 0)
    write(spark.createDataFrame([("a", 3)], "word string, n long"), 1)
    write(spark.createDataFrame([("a", 3)], "word string, n long"), 1)  # replayed batch
    latest = ingest.read_latest(spark, path, ["word"], "word string, n long")
    assert sorted(map(tuple, latest.collect())) == [("a", 3), ("b", 1)]
