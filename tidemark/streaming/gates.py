"""Rows and the messages of a global switch on one stream, judged batch by batch."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import time_bucket
from tidemark.operators.rules import switch_gate

DAY_US = 86_400_000_000


def marked(rows: DataFrame, switches: DataFrame, ts: str, switch_ts: str = "ts") -> DataFrame:
    """Both streams as one, with ``is_marker`` true for switch messages."""
    messages = switches.select(F.lit(True).alias("is_marker"), F.col(switch_ts).alias(ts), "change_id", "is_open")
    return rows.withColumn("is_marker", F.lit(False)).unionByName(messages, allowMissingColumns=True)


def messages_for(rows: DataFrame, known: DataFrame, ts: str) -> DataFrame:
    """The part of ``known``, switch messages in folders by ``day``, that decides about ``rows``: the messages of
    the rows' own days, and of the latest day before each that has any."""
    days = sorted(r[0] for r in known.select("day").distinct().collect())  # one row a calendar day
    met = {r[0] for r in rows.where(F.col(ts).isNotNull()).select(time_bucket(ts, DAY_US)).distinct().collect()}
    ends = {bisect_right(days, day) for day in met}
    return known.where(F.col("day").isin(*{day for end in ends for day in days[max(end - 2, 0) : end]}))


def marked_gate_writer(path: str, switch_path: str, ts: str):
    """``foreachBatch`` function for the stream of ``marked``: writes the rows that meet an open switch,
    and every switch message, to ``path``.

    A row is judged once, however late it is, by all switch messages that have arrived.  These are kept
    in ``switch_path`` by their day, and a batch reads only the days that can decide about its rows.
    Both have a ``batch=<id>`` folder per batch, which a repeated batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        messages, rows = batch.where("is_marker"), batch.where("NOT is_marker")
        changes = messages.select(ts, "change_id", "is_open").where(F.col(ts).isNotNull() & F.col("is_open").isNotNull())
        changes.withColumn("day", time_bucket(ts, DAY_US)).write.mode("overwrite").partitionBy("day").parquet(f"{switch_path}/batch={batch_id}")
        stored = changes.schema.add("batch", "long").add("day", "long")
        known = batch.sparkSession.read.schema(stored).parquet(switch_path).where(F.col("batch") <= batch_id)
        passed = switch_gate(rows, messages_for(rows, known, ts).drop("batch", "day"), ts, switch_ts=ts)
        passed.unionByName(messages).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write
