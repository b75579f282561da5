"""Jobs that re-split tables into partitions and report where each row landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import layout
from tidemark.sources.tables import read_table

_LOG_COLS = ["log_seq", "activity", "agent_id"]


def layout_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    pay = read_table(spark, folder, "payments").select("pay_id", "order_id", "payment", "source", "ts")
    return layout.by_key(pay, n, "order_id").select("part", "pay_id", "order_id", "payment", "source", "ts")


def layout_balanced(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    logs = read_table(spark, folder, "process_logs").select(*_LOG_COLS)
    return layout.balanced(logs, n).select("part", *_LOG_COLS)


def layout_random(spark: SparkSession, folder: str, n: int = 8, seed: int = 42) -> DataFrame:
    logs = read_table(spark, folder, "process_logs").select(*_LOG_COLS)
    return layout.random_spread(logs, n, "log_seq", seed).select("part", *_LOG_COLS)


def layout_resize(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    logs = read_table(spark, folder, "process_logs").select(*_LOG_COLS)
    return layout.resize(logs, n).select("part", *_LOG_COLS)


def layout_single(spark: SparkSession, folder: str) -> DataFrame:
    sw = read_table(spark, folder, "switch_changes").select("change_id", "ts", "is_open")
    return layout.single(sw).select("part", "change_id", "ts", "is_open")


def layout_replicate(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    sw = read_table(spark, folder, "switch_changes").select("change_id", "ts", "is_open")
    return layout.replicate(sw, n).select("shard", "change_id", "ts", "is_open")


LAYOUT_REPLICATE_SQL = """
SELECT CAST(shard AS INTEGER) AS shard, change_id, ts, is_open FROM switch_changes, range(3) r(shard)
"""


def layout_custom(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    fl = read_table(spark, folder, "feed_long").select("seq", "val")
    return layout.custom_modulo(fl, n, "val").select("part", "seq", "val")


LAYOUT_CUSTOM_SQL = """
SELECT CAST(coalesce(((val % 3) + 3) % 3, 0) AS INTEGER) AS part, seq, val FROM feed_long
"""
