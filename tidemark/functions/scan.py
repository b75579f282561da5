"""Prefix scans that survive hot keys.

A running count or running maximum written as one window per key puts every row of a hot
key (or, for a global order, every row) into one task.  These helpers split the order into
buckets instead:

1. aggregate each (key, bucket) to one row - map-side partial aggregation keeps this cheap;
2. scan the small per-bucket table per key to get each bucket's carry-in;
3. scan rows within (key, bucket) - a partition that a hot key spreads over many tasks -
   and add the carry-in, joined back on (key, bucket).

The bucket expression must be monotone in the order (for example an epoch-aligned time
bucket of the leading order column).  Keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding


def _bucket_key(keys: Sequence[str], bucket: Column) -> Column:
    """Keys and bucket as one value.  A struct with null fields equals another with the same ones, so
    that rows with a null key or time stay in joins on it."""
    return F.struct(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keys)), bucket.alias("bucket"))


def _keys_of(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"_scan_b.k{i}") for i in range(len(keys))]


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "n",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows in ``order``.

    Rows tied on the whole order (exact copies) get consecutive positions."""
    keys = list(keys)
    b = df.withColumn("_scan_b", _bucket_key(keys, bucket))
    per_bucket = b.groupBy("_scan_b").agg(F.count(F.lit(1)).alias("_scan_c"))
    before = Window.partitionBy(*_keys_of(keys)).orderBy("_scan_b").rowsBetween(_UNB, -1)
    offsets = per_bucket.select(
        "_scan_b", F.coalesce(F.sum("_scan_c").over(before), F.lit(0)).alias("_scan_off")
    )
    inner = Window.partitionBy("_scan_b").orderBy(*order)
    return (
        b.withColumn("_scan_rn", F.row_number().over(inner))
        .join(offsets, "_scan_b")
        .withColumn(name, (F.col("_scan_off") + F.col("_scan_rn")).cast("bigint"))
        .drop("_scan_b", "_scan_rn", "_scan_off")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    order: Sequence[Column | str],
    bucket: Column,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the key's rows up to this one in ``order``
    (or strictly before it when ``include_current`` is false).  ``keys`` may be empty for one
    global order; the carry-in table then has one row per bucket."""
    keys = list(keys)
    b = df.withColumn("_scan_b", _bucket_key(keys, bucket)).withColumn("_scan_v", value)
    per_bucket = b.groupBy("_scan_b").agg(F.max("_scan_v").alias("_scan_m"))
    before = Window.partitionBy(*_keys_of(keys)).orderBy("_scan_b").rowsBetween(_UNB, -1)
    carry = per_bucket.select("_scan_b", F.max("_scan_m").over(before).alias("_scan_carry"))
    upto = 0 if include_current else -1
    inner = Window.partitionBy("_scan_b").orderBy(*order).rowsBetween(_UNB, upto)
    return (
        b.withColumn("_scan_in", F.max("_scan_v").over(inner))
        .join(carry, "_scan_b")
        .withColumn(name, F.greatest(F.col("_scan_carry"), F.col("_scan_in")))
        .drop("_scan_b", "_scan_v", "_scan_in", "_scan_carry")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    order: Sequence[Column | str],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this one in ``order``
    (nulls ignored; null while every value so far is null).  Use an exact type (integer or
    decimal) so the result does not depend on how rows are grouped."""
    keys = list(keys)
    b = df.withColumn("_scan_b", _bucket_key(keys, bucket)).withColumn("_scan_v", value)
    per_bucket = b.groupBy("_scan_b").agg(F.sum("_scan_v").alias("_scan_s"))
    before = Window.partitionBy(*_keys_of(keys)).orderBy("_scan_b").rowsBetween(_UNB, -1)
    carry = per_bucket.select("_scan_b", F.sum("_scan_s").over(before).alias("_scan_carry"))
    inner = Window.partitionBy("_scan_b").orderBy(*order).rowsBetween(_UNB, 0)
    total = F.when(
        F.col("_scan_carry").isNull() & F.col("_scan_in").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_scan_carry"), F.lit(0)) + F.coalesce(F.col("_scan_in"), F.lit(0)))
    return (
        b.withColumn("_scan_in", F.sum("_scan_v").over(inner))
        .join(carry, "_scan_b")
        .withColumn(name, total)
        .drop("_scan_b", "_scan_v", "_scan_in", "_scan_carry")
    )


def running_lists(
    df: DataFrame,
    keys: Sequence[str],
    values: dict[str, str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add, for every row, the non-null values of its key's rows up to this one in ``order``, as arrays
    (output name -> input column).

    The output grows with rows times history.  Only the list before each bucket is carried, and no step
    sorts or keeps the finished rows, so put this step last."""
    keys = list(keys)
    b = df.withColumn("_scan_b", _bucket_key(keys, bucket))
    found = F.struct(*(F.col(c).alias(f"o{i}") for i, c in enumerate(order)), *(F.col(c).alias(n) for n, c in values.items()))
    per_bucket = b.groupBy("_scan_b").agg(F.array_sort(F.collect_list(found)).alias("_scan_l"))
    before = Window.partitionBy(*_keys_of(keys)).orderBy("_scan_b").rowsBetween(_UNB, -1)
    carry = per_bucket.select("_scan_b", *(
        F.flatten(F.collect_list(F.filter(F.col("_scan_l")[n], lambda v: v.isNotNull())).over(before)).alias(f"_scan_{n}") for n in values
    ))
    inner = Window.partitionBy("_scan_b").orderBy(*order).rowsBetween(_UNB, 0)
    return (
        b.select("*", *(F.collect_list(c).over(inner).alias(f"_scan_in_{n}") for n, c in values.items()))
        .join(carry, "_scan_b")
        .select(*df.columns, *(F.concat(f"_scan_{n}", f"_scan_in_{n}").alias(n) for n in values))
    )


def first_row_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Add, for every row, the values of ``columns`` (output name -> input column) taken
    from the key's first row in ``order``: a partial-aggregated ``min_by`` joined back."""
    keys = list(keys)
    rank = F.struct(*[F.col(c) for c in order])
    keyed = df.withColumn("_scan_k", F.struct(*keys))  # null keys are equal inside a struct
    firsts = keyed.groupBy("_scan_k").agg(
        *[F.min_by(F.col(src), rank).alias(out) for out, src in columns.items()]
    )
    return keyed.join(firsts, "_scan_k").drop("_scan_k")
