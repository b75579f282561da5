"""Jobs that look for suspicious traces in the records of processes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.patterns import chains
from tidemark.plans.logs import FIRST_MS, LAST_MS, logs

DOWNLOAD = ("dns_query", "net_connect", "file_write")
DOWNLOAD_MS = 60_000


def process_download_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Processes that look up a name, connect and then write a file within a minute, with the first such
    write and the latest lookup before it."""
    timed = logs(spark, folder).where(
        F.col("process_global_uid").isNotNull() & F.col("unified_time").between(FIRST_MS, LAST_MS)
    ).select("process_global_uid", "activity", "agent_id", "log_seq", F.col("unified_time").cast("bigint").alias("ms"))
    written = chains(timed, "process_global_uid", "ms", "activity", DOWNLOAD, DOWNLOAD_MS)
    first = F.min(F.struct("ms", "log_seq", "started_ms", "agent_id")).alias("first")
    return written.groupBy("process_global_uid").agg(first).select(
        "process_global_uid", "first.agent_id", F.timestamp_millis("first.started_ms").alias("lookup_at"),
        F.timestamp_millis("first.ms").alias("written_at"),
    )


PROCESS_DOWNLOAD_ALERTS_SQL = """
WITH e AS (SELECT process_global_uid AS p, activity, CAST(unified_time AS BIGINT) AS ms, log_seq, agent_id FROM process_logs
           WHERE process_global_uid IS NOT NULL AND unified_time BETWEEN 1000000000000 AND 253402300799999),
m AS (SELECT w.p, w.agent_id, w.log_seq, d.ms AS looked, w.ms AS written
      FROM e w JOIN e c ON c.p = w.p AND c.activity = 'net_connect' AND c.ms < w.ms
               JOIN e d ON d.p = w.p AND d.activity = 'dns_query' AND d.ms < c.ms AND d.ms >= w.ms - 60000
      WHERE w.activity = 'file_write')
SELECT DISTINCT ON (p) p AS process_global_uid, agent_id, make_timestamptz(looked * 1000) AS lookup_at,
       make_timestamptz(written * 1000) AS written_at
FROM m ORDER BY p, written, log_seq, looked DESC
"""
