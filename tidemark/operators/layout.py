"""Controls over how a table is split into partitions.

Each returns the repartitioned DataFrame with ``part``, the 0-based partition that holds the
row (``spark_partition_id`` after the exchange), so placement can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash partitioning: equal keys end up together."""
    return _with_part(df.repartition(n, *keys))


def balanced(df: DataFrame, n: int) -> DataFrame:
    """Exact round robin: the i-th row of the table (in its scan order) goes to i mod n, so
    partition sizes differ by at most one.

    The global index is the row's position within its input partition plus the number of
    rows in earlier input partitions - a tiny per-partition count table scanned once - so
    no task sees more than its own input partition."""
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    target = ((F.col("_off") + F.col("_pos")) % F.lit(n)).cast("int")
    placed = tagged.join(F.broadcast(offsets), "_pid").withColumn("_t", target)
    return _with_part(placed.repartitionById(n, "_t").drop("_pid", "_pos", "_off", "_t"))


def random_spread(df: DataFrame, n: int, seq: str, seed: int) -> DataFrame:
    """Uniform placement by a seeded hash of ``seq``: reruns and task retries place every row
    the same way, and copies of a row together."""
    target = F.pmod(F.xxhash64(F.col(seq), F.lit(seed)), F.lit(n)).cast("int")
    return _with_part(df.withColumn("_t", target).repartitionById(n, "_t").drop("_t"))


def resize(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions: ``coalesce`` (no shuffle) when shrinking, a round-robin
    ``repartition`` when growing."""
    current = df.rdd.getNumPartitions()
    return _with_part(df.coalesce(n) if n <= current else df.repartition(n))


def single(df: DataFrame) -> DataFrame:
    """Everything in one partition; for small results only."""
    return _with_part(df.repartition(1))


def replicate(df: DataFrame, n: int, name: str = "shard") -> DataFrame:
    """Every row copied to each of ``n`` shards."""
    return df.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name), "*")


def custom_modulo(df: DataFrame, n: int, column: str) -> DataFrame:
    """Partition = ``column`` mod n, taken non-negative; null goes to partition 0."""
    target = F.coalesce(F.pmod(F.col(column), F.lit(n)), F.lit(0)).cast("int")
    return _with_part(df.withColumn("_t", target).repartitionById(n, "_t").drop("_t"))
