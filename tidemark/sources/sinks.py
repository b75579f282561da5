"""Sinks: files, labelled destinations, and a resumable sink that flushes in small batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_folder(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` in a self-describing format; a rerun replaces the content."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def labelled(results: Mapping[str, DataFrame]) -> DataFrame:
    """Several results as one, each row under the label of its result."""
    out = None
    for label, df in results.items():
        tagged = df.select(F.lit(label).alias("label"), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def write_labelled(df: DataFrame, path: str) -> None:
    """One destination, one sub-folder per label."""
    df.write.mode("overwrite").partitionBy("label").parquet(path)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).withColumn("label", F.col("label").cast("string"))


def batched_writer(path: str, max_rows: int = 10, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch in flushes of at most ``max_rows``
    rows (a short tail is flushed too).  Output goes to ``path/batch=<id>`` with overwrite, so
    a batch replayed after a restart replaces its own output instead of doubling it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("maxRecordsPerFile", max_rows)
            .format(fmt)
            .save(f"{path}/batch={batch_id}")
        )

    return write


def start_batched_sink(
    stream: DataFrame, path: str, checkpoint: str, max_rows: int = 10, interval: str = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Run ``stream`` into ``path`` through ``batched_writer``, checkpointing progress every
    ``interval`` (or draining what is available when ``available_now``)."""
    writer = stream.writeStream.foreachBatch(batched_writer(path, max_rows)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_batched(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/batch=*")
