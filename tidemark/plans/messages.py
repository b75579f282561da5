"""Jobs over raw message-bus payloads: raw ingest, decoding, rejects, daily top activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time_from_millis
from tidemark.operators import ranking, windows
from tidemark.sources import messages
from tidemark.sources.tables import read_table


def bus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_messages")


def kafka_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return messages.raw_values(bus(spark, folder))


KAFKA_RAW_INGEST_SQL = "SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM log_messages"


def kafka_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_logs(messages.distinct_messages(bus(spark, folder)))


def json_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return messages.rejects(messages.distinct_messages(bus(spark, folder)))


def top_activities_per_day(typed_logs: DataFrame, n: int = 3) -> DataFrame:
    timed = typed_logs.where(F.col("activity").isNotNull() & F.col("unified_time").isNotNull()).withColumn(
        "event_time", event_time_from_millis("unified_time")
    )
    counts = windows.window_count(timed, ["activity"], "event_time", "1 day")
    return ranking.top_n(counts, "activity", n, "window_start").select(
        F.col("window_start").alias("day_start"), "rank", "activity", "n"
    )


def rank_daily_counts(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` activities per day from (day_start, activity, n) counts."""
    return ranking.top_n(counts.withColumnRenamed("day_start", "window_start"), "activity", n, "window_start").select(
        F.col("window_start").alias("day_start"), "rank", "activity", "n"
    )


def daily_top_activities(spark: SparkSession, folder: str) -> DataFrame:
    return top_activities_per_day(kafka_log_ingest(spark, folder))


_DISTINCT_MESSAGES_SQL = "SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM log_messages"
_IS_OBJECT_SQL = "(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"

def _field_sql(name: str) -> str:
    return f"(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.{name}') END)"


KAFKA_LOG_INGEST_SQL = f"""
SELECT topic, kafka_partition, msg_offset, {_field_sql('activity')} AS activity,
       TRY_CAST({_field_sql('unified_time')} AS DECIMAL(38,0)) AS unified_time,
       {_field_sql('pguid')} AS process_global_uid, {_field_sql('agent_id')} AS agent_id
FROM ({_DISTINCT_MESSAGES_SQL}) WHERE {_IS_OBJECT_SQL}
"""

JSON_LOG_REJECTS_SQL = f"""
SELECT topic, kafka_partition, msg_offset, value AS raw_value
FROM ({_DISTINCT_MESSAGES_SQL}) WHERE NOT coalesce({_IS_OBJECT_SQL}, false)
"""

DAILY_TOP_ACTIVITIES_SQL = f"""
WITH t AS (SELECT activity, CAST(unified_time AS BIGINT) AS ms FROM ({KAFKA_LOG_INGEST_SQL})
           WHERE activity IS NOT NULL AND unified_time IS NOT NULL),
c AS (SELECT make_timestamptz(CAST(floor(ms / 86400000) AS BIGINT) * 86400000000) AS day_start, activity, count(*) AS n
      FROM t GROUP BY 1, 2),
r AS (SELECT day_start, CAST(row_number() OVER (PARTITION BY day_start ORDER BY n DESC, activity) AS INTEGER) AS rank,
             activity, n FROM c)
SELECT * FROM r WHERE rank <= 3
"""
