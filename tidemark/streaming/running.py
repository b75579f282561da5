"""Running values over all rows of a stream, in order of event time, without a step that gets every row.

The stream is held back in short windows until no earlier row can come.  Each micro-batch then holds
whole windows, which the batch operators scan in parallel; only one number goes from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import running_max_compare

SIDES = ("left", "right")


def in_whole_windows(left: DataFrame, right: DataFrame, ts: str, seq: str, value: str, width: str, delay: str, shards: int) -> DataFrame:
    """``rows``, arrays of ``(ts, seq, value, side)``, once both streams have passed their window of ``width``.

    Either stream may run ahead of the other.  A window's rows are spread over ``shards`` groups."""
    parts = [
        stream.withWatermark(ts, delay).select(
            ts, F.pmod(F.xxhash64(seq), F.lit(shards)).alias("shard"),
            F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), F.col(value).cast("long").alias("value"), F.lit(side).alias("side")).alias("row"),
        )
        for side, stream in zip(SIDES, (left, right))
    ]
    held = parts[0].unionByName(parts[1]).groupBy(F.window(ts, width), "shard").agg(F.collect_list("row").alias("rows"))
    return held.select("rows")


def compare_writer(path: str, factor: int = 100) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for ``in_whole_windows`` that compares each right value with the running
    maximum of ``factor`` times the left values, from 0.

    Results go to ``path/out`` and the maximum so far to ``path/maximum``, by micro-batch, so that a batch
    repeated after a stop starts from the same maximum and replaces its results."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.select(F.inline("rows")).persist()
        try:
            start = spark.read.parquet(f"{path}/maximum/batch={batch_id - 1}").first()["m"] if batch_id else 0
            left, right = (rows.where(F.col("side") == side) for side in SIDES)
            found = running_max_compare(left, right, "ts", "seq", "value", factor, start)
            found.write.mode("overwrite").parquet(f"{path}/out/batch={batch_id}")
            top = left.agg(F.greatest(F.lit(start).cast("long"), F.max(F.col("value") * factor)).alias("m"))
            top.write.mode("overwrite").parquet(f"{path}/maximum/batch={batch_id}")
        finally:
            rows.unpersist()

    return write
