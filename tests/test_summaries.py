"""The hourly table after late rows, repeated loads and corrected days."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from tests.helpers import EPOCH_2024, bag, ms
from tidemark.plans import summaries
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

HOUR = 3_600_000
SCHEMA = "log_seq long, activity string, unified_time string, process_global_uid string, agent_id string"
FIRST, SECOND = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def rows(spark, *values):
    text = spark.createDataFrame([(s, a, None if t is None else str(t), p, g) for s, a, t, p, g in values], SCHEMA)
    return text.withColumn("unified_time", F.col("unified_time").cast("decimal(38,0)"))


def test_hourly_table(spark):
    early, late = EPOCH_2024 + 5, EPOCH_2024 + HOUR - 1
    first = rows(spark, (1, "read", early, "p", "a"), (1, "read", early, "p", "a"), (2, "read", late, None, "a"),
                 (3, None, early, "p", "a"), (4, "read", None, "p", "a"), (5, "read", 10**30, "p", "a"))
    second = rows(spark, (6, "read", late, "p", "a"), (7, "read", late, "q", "a"), (8, "Read", EPOCH_2024 + 24 * HOUR, "p", "a"))
    want = {(ms(0), "a", "read", 4, 2), (ms(24 * HOUR), "a", "Read", 1, 1)}
    for order in ([(first, FIRST), (second, SECOND)], [(second, SECOND), (first, FIRST), (second, SECOND)]):
        table = scratch_path(spark, "hourly-test")
        summaries.create_table(spark, table)
        for df, day in order:
            summaries.load_day(df, day, table)
        assert bag(summaries.read_summary(spark, table).collect()) == bag(want)
        held = spark.read.parquet(f"{table}/quarantine")
        assert sorted(r.log_seq for r in held.collect()) == [3, 4, 5]
    # A corrected load takes back what the day gave before, also where an hour has no rows left.
    summaries.load_day(second.where("log_seq = 6"), SECOND, table)
    assert bag(summaries.read_summary(spark, table).collect()) == bag({(ms(0), "a", "read", 3, 1)})


def test_job_matches_sql(spark, data_dir):
    """On the logs of three days, which keep the test short: each day is a load of its own."""
    folder = scratch_path(spark, "three-days")
    logs = read_table(spark, f"{data_dir}/sf0.001", "process_logs")
    logs.where("arrival_ts < '2024-03-04'").write.parquet(f"{folder}/process_logs.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW process_logs AS SELECT * FROM '{folder}/process_logs.parquet/*.parquet'")
    want = con.execute(summaries.HOURLY_ACTIVITY_TABLE_SQL).fetchall()
    assert want and bag(summaries.hourly_activity_table(spark, folder).collect()) == bag(want)


def test_a_load_finds_its_days_without_reading_rows(spark, monkeypatch):
    """Also days before 1970, and days that a repeated load no longer has."""
    table = scratch_path(spark, "hourly-test")
    summaries.create_table(spark, table)
    loads = [rows(spark, (1, "read", -1, "p", "a"), (2, "read", EPOCH_2024, None, "a")), rows(spark, (2, "read", EPOCH_2024, None, "a"))]
    with monkeypatch.context() as patched:
        patched.delattr(type(loads[0]), "collect")
        for load in loads:
            summaries.load_day(load, FIRST, table)
    assert bag(summaries.read_summary(spark, table).collect()) == bag({(ms(0), "a", "read", 1, 0)})
