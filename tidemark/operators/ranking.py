"""Per-window rankings.

Both forms rank the small per-(key, window) count table, never raw rows.  ``top_n`` is a
``row_number() <= n`` filter, which Spark plans as a ``WindowGroupLimit`` before the shuffle,
so each task forwards at most n rows per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranking_ascending(counts: DataFrame, key: str, group: str = "window_end") -> DataFrame:
    """For each ``group``, every (key, n) sorted by n ascending, then key ascending."""
    ranked = F.array_sort(F.collect_list(F.struct(F.col("n"), F.col(key).alias("k"))))
    return counts.groupBy(group).agg(
        F.transform(ranked, lambda x: F.struct(x["k"].alias(key), x["n"].alias("n"))).alias("ranking")
    )


def top_n(counts: DataFrame, key: str, n: int, group: str = "window_start") -> DataFrame:
    """The ``n`` largest counts per ``group``, ties broken by key ascending: ``rank`` 1..n."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(group, "rank", key, "n")
    )
