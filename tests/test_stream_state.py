"""Streams over many keys: what they keep, and how many batches small files take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sources import text

KEYS = 3000


@pytest.fixture
def stream(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    path = scratch_path(spark, "many-keys")
    rows = session.range(KEYS).select("id", F.col("id").alias("seq"), F.lit("a").alias("word"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("at")).withColumn("ts", F.col("at"))
    rows.write.parquet(path)
    return session.readStream.schema(rows.schema).parquet(path)


def test_small_files_share_a_batch(spark):
    base = scratch_path(spark, "small-files")
    spark.range(0, 20, 1, 20).selectExpr("string(id)").write.text(f"{base}/in")
    lines = text.stream_lines(spark, f"{base}/in", bytes_per_batch=1 << 20)
    query = lines.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/out", format="parquet")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [20]
