"""Row-wise projections, filters, flattening, bucketing, side outputs and unions.

All are narrow transformations: no shuffle, fused into one whole-stage-codegen stage with
the scan, and the projections prune the parquet read to the columns used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import clamp_to_int, parse_decimal_number


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def project_with_literal(df: DataFrame, columns: Sequence[str], name: str = "one", value: int = 1) -> DataFrame:
    """The given columns plus a constant ``bigint`` column, the usual shape for counting."""
    return df.select(*columns, F.lit(value).cast("bigint").alias(name))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (binary comparison; null never matches).
    The predicate reaches the parquet scan as a pushed filter."""
    return df.where(F.col(column) == F.lit(value))


def flatten_fields(df: DataFrame, id_column: str, fields: Sequence[str]) -> DataFrame:
    """One row per (row, field): ``pos`` is the field's index and ``value`` its text."""
    as_text = F.array(*[F.col(f).cast("string") for f in fields])
    return df.select(id_column, F.posexplode(as_text).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def bucket_by_number(df: DataFrame, column: str, n: int, name: str = "bucket") -> DataFrame:
    """``name`` = integer part of ``column`` read as a decimal number, times ``n``.

    Text that is not a plain decimal number gives null; the product is a double and
    saturates at the int bounds."""
    x = parse_decimal_number(column)
    return df.withColumn(name, clamp_to_int(x * F.lit(float(n))))


def with_side_output(
    df: DataFrame,
    main_columns: Sequence[str],
    side_columns: Sequence[str],
    side_value: Column,
    side_name: str = "side_value",
) -> DataFrame:
    """Both outputs of one pass, tagged by ``output`` (``main`` or ``side``).

    Each input row becomes two rows through one ``inline`` generator, so the input is read
    once; write it partitioned by ``output`` to get two destinations."""
    all_cols = list(dict.fromkeys([*main_columns, *side_columns]))
    main = F.struct(
        F.lit("main").alias("output"),
        *[F.col(c).alias(c) if c in main_columns else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in all_cols],
        F.lit(None).cast("int").alias(side_name),
    )
    side = F.struct(
        F.lit("side").alias("output"),
        *[F.col(c).alias(c) if c in side_columns else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in all_cols],
        side_value.cast("int").alias(side_name),
    )
    return df.select(F.inline(F.array(main, side)))


def tag_source(df: DataFrame, value: str, tag: str, keep: Sequence[str] = (), value_type: str = "bigint") -> DataFrame:
    """Shape one input of a union: its value widened to ``value_type`` plus a source tag."""
    return df.select(F.lit(tag).alias("src"), *keep, F.col(value).cast(value_type).alias("val"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
