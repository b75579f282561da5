"""Streaming ingest and sinks: word counts, message decoding with a quarantine, changelog
and batched sinks.  Every writer is idempotent per micro-batch (it overwrites the batch's own
folder), so a batch replayed after a restart replaces rather than doubles its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import text
from tidemark.sources import messages


def word_counts(lines: DataFrame) -> DataFrame:
    """Running word counts over a stream of lines; write in update mode."""
    return text.word_count(text.tokenize(lines.withColumn("line_id", F.lit(0).cast("bigint"))))


def changelog_writer(path: str):
    """``foreachBatch`` function storing each micro-batch's updated rows under
    ``path/batch=<id>``; ``read_latest`` folds them into the current table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The last written row per key across all stored micro-batches."""
    rows = spark.read.schema(schema).parquet(f"{path}/batch=*").withColumn(
        "_batch", F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1).cast("bigint")
    )
    latest = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "_batch")


def new_messages(batch: DataFrame, batch_id: int, *written: str) -> DataFrame:
    """The batch's messages without copies of each other or of messages that earlier batches wrote.

    However late a partition is, only copies are removed.  Offsets rise over time, so the range of
    the batch's offsets limits which of the written files are read."""
    distinct = messages.distinct_messages(batch)
    if not batch_id:
        return distinct
    low, high = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    for path in written:
        earlier = batch.sparkSession.read.parquet(path).where(F.col("batch") < batch_id)
        known = earlier.where(F.col("msg_offset").between(F.lit(low), F.lit(high))).select(*messages.POSITION)
        distinct = distinct.join(known, messages.POSITION, "left_anti").select(*batch.columns)
    return distinct


def ingest_writer(typed_path: str, reject_path: str, fail_on_reject: bool = False, raw_path: str | None = None):
    """``foreachBatch`` function decoding each micro-batch once and writing typed rows and
    rejects to their own tables (``batch=<id>`` folders, overwritten on replay); with
    ``raw_path`` the undecoded values are kept as well.  A message delivered again is written once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_messages(batch, batch_id, typed_path, reject_path).persist()
        try:
            if raw_path is not None:
                messages.raw_values(batch).write.mode("overwrite").parquet(f"{raw_path}/batch={batch_id}")
            messages.decode_logs(batch, fail_on_reject).write.mode("overwrite").parquet(f"{typed_path}/batch={batch_id}")
            messages.rejects(batch).write.mode("overwrite").parquet(f"{reject_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def activity_day_counts(typed_logs: DataFrame) -> DataFrame:
    """Running counts per (UTC day, activity) of decoded log rows; write in update mode and
    rank the stored counts (``tidemark.plans.messages.rank_daily_counts``)."""
    timed = typed_logs.where(F.col("activity").isNotNull() & F.col("unified_time").isNotNull())
    day = F.window(F.timestamp_millis(F.col("unified_time").cast("bigint")), "1 day").start
    return timed.groupBy(day.alias("day_start"), "activity").agg(F.count(F.lit(1)).alias("n"))
