"""Jobs over the two number feeds: unions and the running-maximum comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import running, transforms
from tidemark.sources.tables import read_table


def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    a = transforms.tag_source(feed(spark, folder, "feed_int"), "val", "s1")
    b = transforms.tag_source(feed(spark, folder, "feed_long"), "val", "s2")
    return transforms.union_all(a, b).select("val", "src")


UNION_ALL_SQL = """
SELECT CAST(val AS BIGINT) AS val, 's1' AS src FROM feed_int
UNION ALL SELECT val, 's2' FROM feed_long
"""


def union_tagged(spark: SparkSession, folder: str) -> DataFrame:
    a = transforms.tag_source(feed(spark, folder, "feed_int"), "val", "s1", keep=["seq", "ts"])
    b = transforms.tag_source(feed(spark, folder, "feed_long"), "val", "s2", keep=["seq", "ts"])
    return transforms.union_all(a, b).select("src", "seq", "val", "ts")


UNION_TAGGED_SQL = """
SELECT 's1' AS src, seq, CAST(val AS BIGINT) AS val, ts FROM feed_int
UNION ALL SELECT 's2', seq, val, ts FROM feed_long
"""


def running_max_compare(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_max_compare(feed(spark, folder, "feed_int"), feed(spark, folder, "feed_long"), "ts", "seq", "val")


RUNNING_MAX_COMPARE_SQL = """
WITH u AS (SELECT ts, 0 AS side, seq, CAST(val AS BIGINT) AS val FROM feed_int
           UNION ALL SELECT ts, 1, seq, val FROM feed_long),
s AS (SELECT *, greatest(0, coalesce(max(CASE WHEN side = 0 THEN val * 100 END)
                 OVER (ORDER BY ts, side, seq ROWS UNBOUNDED PRECEDING), 0)) AS m FROM u)
SELECT seq, val, m, CASE WHEN val IS NULL THEN NULL WHEN m > val THEN '>' ELSE '<=' END AS verdict
FROM s WHERE side = 1
"""
