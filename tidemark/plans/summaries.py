"""A summary table of host activity that is kept right by daily loads.

Each load keeps its own counts per hour and process beside the summary, so that loading a day again
replaces what it gave before, and so that processes seen in two loads count once.  Only the days of
event time that a load touches are summed up anew.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time_from_millis, time_bucket
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

HOUR_MS, DAY_US = 3_600_000, 86_400_000_000
KEYS = ["hour_start", "agent_id", "activity"]
PARTS = "hour_start timestamp, agent_id string, activity string, process_global_uid string, n long, load_day string, event_day int"
SUMMARY = "hour_start timestamp, agent_id string, activity string, n long, processes long, event_day int"


def _with_hour(rows: DataFrame) -> DataFrame:
    millis = F.when(event_time_from_millis("unified_time").isNotNull(), F.col("unified_time").try_cast("bigint"))
    return rows.withColumn("hour_start", event_time_from_millis(millis - F.pmod(millis, F.lit(HOUR_MS))))


def create_table(spark: SparkSession, table: str) -> None:
    """An empty table in the new folder ``table``."""
    spark.createDataFrame([], PARTS).write.partitionBy("load_day", "event_day").parquet(f"{table}/parts")
    spark.createDataFrame([], SUMMARY).write.partitionBy("event_day").parquet(f"{table}/summary")


def load_day(rows: DataFrame, day: dt.date, table: str) -> None:
    """Bring the table made by ``create_table`` up to date with ``rows``, all log rows that arrived on
    ``day``.  Rows with the same ``log_seq`` count once.  Rows without activity, agent or a usable time
    go to ``table/quarantine``.  Days may come in any order and more than once."""
    spark, parts = rows.sparkSession, f"{table}/parts"
    timed, usable = _with_hour(rows), F.expr("hour_start IS NOT NULL AND agent_id IS NOT NULL AND activity IS NOT NULL")
    timed.where(~usable).drop("hour_start").write.mode("overwrite").parquet(f"{table}/quarantine/load_day={day}")

    def touched() -> set[int]:
        """The days of event time in this load's folder: their names tell them, so that no row is read."""
        files = spark.read.schema(PARTS).parquet(parts).inputFiles()
        return {int(found[1]) for f in files if (found := re.search(rf"/load_day={day}/event_day=(-?\d+)/[^/]+$", f))}

    days = touched()
    counts = timed.where(usable).dropDuplicates(["log_seq"]).groupBy(*KEYS, "process_global_uid").agg(F.count("*").alias("n"))
    counts.withColumn("event_day", time_bucket("hour_start", DAY_US).cast("int")).write.mode("overwrite").partitionBy(
        "event_day"
    ).parquet(f"{parts}/load_day={day}")
    days |= touched()

    found = spark.read.schema(PARTS).parquet(parts).where(F.col("event_day").isin(*days)).groupBy("event_day", *KEYS).agg(
        F.sum("n").alias("n"), F.count_distinct("process_global_uid").alias("processes")
    )
    # A row without an agent marks each day, so that a day whose rows are all gone is replaced as well.
    marks = spark.createDataFrame([(d,) for d in sorted(days)], "event_day int")
    found.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("event_day").parquet(f"{table}/summary")


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """One row per hour, agent and activity: its rows ``n`` and their distinct ``processes``."""
    found = spark.read.schema(SUMMARY).parquet(f"{table}/summary")
    return found.where(F.col("agent_id").isNotNull()).select(*KEYS, "n", "processes")


def hourly_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logs one day of arrival after the other and return the table after the last.  They are split
    by day once, so that a load reads its own day only."""
    logs, table = read_table(spark, folder, "process_logs"), scratch_path(spark, "hourly-activity")
    create_table(spark, table)
    by_day, arrived = scratch_path(spark, "logs-by-day"), logs.where("arrival_ts IS NOT NULL")
    arrived.withColumn("_day", time_bucket("arrival_ts", DAY_US)).write.partitionBy("_day").parquet(by_day)
    split = spark.read.schema(logs.schema.add("_day", "long")).parquet(by_day)
    for (number,) in sorted(split.select("_day").distinct().collect()):
        load_day(split.where(F.col("_day") == number).drop("_day"), dt.date(1970, 1, 1) + dt.timedelta(days=number), table)
    return read_summary(spark, table)


HOURLY_ACTIVITY_TABLE_SQL = """
WITH once AS (SELECT DISTINCT ON (log_seq) * FROM process_logs),
timed AS (SELECT *, CAST(unified_time AS BIGINT) AS ms FROM once
          WHERE activity IS NOT NULL AND agent_id IS NOT NULL AND abs(unified_time) <= 9223372036854775)
SELECT make_timestamptz(CAST(floor(ms / 3600000) AS BIGINT) * 3600000000) AS hour_start, agent_id, activity,
       count(*) AS n, count(DISTINCT process_global_uid) AS processes
FROM timed GROUP BY 1, 2, 3
"""
