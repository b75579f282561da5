"""Jobs that write results to destinations and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sources import sinks
from tidemark.sources.tables import read_table


def file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Payments written to a parquet folder (a rerun replaces it) and read back."""
    path = scratch_path(spark, "file-sink")
    sinks.write_folder(read_table(spark, folder, "payments"), path)
    return sinks.read_folder(spark, path).select("pay_id", "order_id", "payment", "done", "source", "ts", "arrival_ts")


FILE_SINK_SQL = "SELECT pay_id, order_id, payment, done, source, ts, arrival_ts FROM payments"


def labelled_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Created and exited processes in one destination partitioned by label, read back."""
    logs = read_table(spark, folder, "process_logs")
    results = {
        "create": logs.where(F.col("activity") == "process_create"),
        "exit": logs.where(F.col("activity") == "process_exit"),
    }
    path = scratch_path(spark, "labelled")
    sinks.write_labelled(sinks.labelled(results), path)
    return sinks.read_labelled(spark, path).select(
        "label", "log_seq", "activity", "unified_time", "process_global_uid", "agent_id", "arrival_ts"
    )


LABELLED_SINK_SQL = """
SELECT CASE activity WHEN 'process_create' THEN 'create' ELSE 'exit' END AS label,
       log_seq, activity, unified_time, process_global_uid, agent_id, arrival_ts
FROM process_logs WHERE activity IN ('process_create', 'process_exit')
"""
