"""Late rows kept instead of lost: every row is labelled with the watermark it met, and late ones go to
an output of their own."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Ship this module's processor to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABELLED = "seq long, event_ms double, arrival_us long, watermark_ms double"


class WatermarkReader(StatefulProcessor):
    """Adds the current watermark to each row; it keeps no state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        for frame in rows:
            yield frame[["seq", "event_ms", "arrival_us"]].assign(watermark_ms=float(watermark) if watermark > 0 else None)

    def close(self) -> None:
        pass


def with_watermark_met(stream: DataFrame, seq: str, event_time: str, arrival: str, delay: str, shards: int) -> DataFrame:
    """``seq, event_time, arrival, watermark, is_late`` of every row of the stream.

    The watermark is the largest event time of earlier micro-batches less ``delay``, null while there is
    none.  A row is late if its event time is not above it, and null if either is null.  No row is dropped.
    Rows are spread over ``shards`` groups."""
    # The event time itself is left out of the processor's input, since Spark would drop late rows by it.
    rows = stream.withWatermark(event_time, delay).select(
        F.pmod(F.xxhash64(seq), F.lit(shards)).alias("shard"), F.col(seq).cast("long").alias("seq"),
        F.unix_millis(event_time).cast("double").alias("event_ms"), F.unix_micros(arrival).alias("arrival_us"),
    )
    met = rows.groupBy("shard").transformWithStateInPandas(
        statefulProcessor=WatermarkReader(), outputStructType=LABELLED, outputMode="Append", timeMode="EventTime"
    )
    event, watermark = (F.timestamp_millis(F.col(c).cast("long")) for c in ("event_ms", "watermark_ms"))
    return met.select(
        F.col("seq").alias(seq), event.alias(event_time), F.timestamp_micros("arrival_us").alias(arrival),
        watermark.alias("watermark"), (event <= watermark).alias("is_late"),
    )


def late_writer(path: str, late_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes late rows to ``late_path`` and all others to ``path``, with the
    number of their micro-batch.  A batch that is repeated after a stop replaces its rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        late = F.coalesce("is_late", F.lit(False))
        try:
            batch.where(~late).write.mode("overwrite").parquet(f"{path}/delivery={batch_id}")
            batch.where(late).write.mode("overwrite").parquet(f"{late_path}/delivery={batch_id}")
        finally:
            batch.unpersist()

    return write
