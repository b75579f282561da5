"""Equi-joins with a time-range predicate, bucketed so hot keys split by time.

Joining only on the key makes a range join quadratic per key and sends a hot key to one
task.  Here one side keeps the single epoch-aligned bucket of its time and the other side is
copied into every bucket its range touches (at most ``range / width + 1``), so each matching
pair meets in exactly one (key, bucket) and the range predicate filters the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_micros


def _bucket_of(ts: str, width_us: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(width_us)).cast("bigint")


def _buckets_spanning(ts: str, lo_us: int, hi_us: int, width_us: int) -> Column:
    first = F.floor((epoch_micros(ts) + F.lit(lo_us)) / F.lit(width_us)).cast("bigint")
    last = F.floor((epoch_micros(ts) + F.lit(hi_us)) / F.lit(width_us)).cast("bigint")
    return F.explode(F.sequence(first, last))


def _range_condition(
    l_ts: Column, r_ts: Column, lo_us: int, hi_us: int, lo_incl: bool, hi_incl: bool
) -> Column:
    diff = epoch_micros(r_ts) - epoch_micros(l_ts)
    lower = diff >= F.lit(lo_us) if lo_incl else diff > F.lit(lo_us)
    upper = diff <= F.lit(hi_us) if hi_incl else diff < F.lit(hi_us)
    return lower & upper


def range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lo_us: int,
    hi_us: int,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
    width_us: int | None = None,
) -> DataFrame:
    """Inner join of rows with equal ``keys`` and ``left_ts + lo <(=) right_ts <(=) left_ts + hi``.

    ``keys`` are join column names present on both sides (kept once); every other column
    name must be distinct between the sides."""
    width = width_us or max(hi_us - lo_us, 1)
    lb = left.withColumn("_rj_b", _buckets_spanning(left_ts, lo_us, hi_us, width))
    rb = right.withColumn("_rj_b", _bucket_of(right_ts, width))
    cond = [lb[k] == rb[k] for k in keys] + [lb["_rj_b"] == rb["_rj_b"]]
    cond.append(_range_condition(lb[left_ts], rb[right_ts], lo_us, hi_us, lo_inclusive, hi_inclusive))
    joined = lb.join(rb, cond, "inner")
    return joined.select(
        *[lb[k] for k in keys],
        *[lb[c] for c in left.columns if c not in keys],
        *[rb[c] for c in right.columns if c not in keys],
    )


def range_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lo_us: int,
    hi_us: int,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
    width_us: int | None = None,
) -> DataFrame:
    """Left rows with no right row of equal keys and ``left_ts + lo <(=) right_ts <(=) left_ts + hi``.

    Every left row, copies included, is kept or dropped on its own; the right side is the one
    copied into buckets, so the anti join never duplicates left rows."""
    width = width_us or max(hi_us - lo_us, 1)
    lb = left.withColumn("_rj_b", _bucket_of(left_ts, width))
    # right ts - left ts in [lo, hi]  <=>  left ts in [right ts - hi, right ts - lo]
    r_sel = right.select(*[F.col(k).alias(f"_rj_k{i}") for i, k in enumerate(keys)],
                         F.col(right_ts).alias("_rj_rts"))
    rb = r_sel.withColumn("_rj_b", _buckets_spanning("_rj_rts", -hi_us, -lo_us, width))
    cond = [lb[k] == rb[f"_rj_k{i}"] for i, k in enumerate(keys)] + [lb["_rj_b"] == rb["_rj_b"]]
    cond.append(_range_condition(lb[left_ts], rb["_rj_rts"], lo_us, hi_us, lo_inclusive, hi_inclusive))
    return lb.join(rb, cond, "left_anti").drop("_rj_b")
