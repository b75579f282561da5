"""As-of lookup of a changing state: for every data row, the state set by the latest change
at or before the row's time.

This is how rules that change over time (an on/off switch, an allow list) are applied to a
table.  A plain range join against intervals costs rows x intervals, and one window over the
whole history runs in one task.  Instead time is cut into epoch-aligned buckets:

* within a (key, bucket), data and change rows are unioned and ``last(state, ignorenulls)``
  runs over that small partition in (time, changes first, change order);
* each (key, bucket) that holds data gets a carry-in: the last state of the key's earlier
  buckets, from a per-(key, bucket) summary that is far smaller than either input;
* the carry-in joins back on (key, bucket) and fills rows with no change earlier in their
  own bucket.

With no keys the rule is global.  Its changes become a table with one row per bucket of time,
holding the state at the bucket's start and the changes inside it.  Data rows look their state up
in the row of their bucket, so a large table is not shuffled when Spark finds the rules small
enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import time_bucket

_UNB = Window.unboundedPreceding
BLOCK = 1000  # buckets without changes that share a row of a global rule


def asof_state(
    data: DataFrame,
    changes: DataFrame,
    data_ts: str,
    change_ts: str,
    state: str,
    name: str,
    data_keys: Sequence[str] = (),
    change_keys: Sequence[str] = (),
    change_order: Sequence[str] = (),
    default: Column | None = None,
    width_us: int = 3_600_000_000,
) -> DataFrame:
    """Add column ``name`` to ``data``: the ``state`` of the latest change with equal keys and
    ``change_ts <= data_ts``; a change at the same time as a row applies first, and among
    changes of equal time the one last in ``change_order`` wins.  Changes with a null state
    are ignored.  Rows with no earlier change get ``default``."""
    data_keys, change_keys = list(data_keys), list(change_keys)
    state_type = changes.schema[state].dataType
    order_cols = list(change_order)

    ch = changes.where(F.col(state).isNotNull()).select(
        *[F.col(ck).alias(dk) for dk, ck in zip(data_keys, change_keys)],
        F.col(change_ts).alias("_as_t"),
        F.struct(*[F.col(c) for c in order_cols] or [F.lit(0)]).alias("_as_ord"),
        F.col(state).alias("_as_state"),
    ).withColumn("_as_b", time_bucket("_as_t", width_us))

    fallback = default if default is not None else F.lit(None).cast(state_type)
    if not data_keys:
        return _global_state(data, ch, data_ts, name, fallback, width_us)

    d = data.withColumn("_as_t", F.col(data_ts)).withColumn("_as_b", time_bucket("_as_t", width_us))

    # 1. latest change within the row's own bucket
    union = d.withColumn("_as_kind", F.lit(1)).unionByName(
        ch.withColumn("_as_kind", F.lit(0)), allowMissingColumns=True
    )
    within_w = (
        Window.partitionBy(*data_keys, "_as_b")
        .orderBy("_as_t", "_as_kind", "_as_ord")
        .rowsBetween(_UNB, 0)
    )
    rows = (
        union.withColumn("_as_in", F.last("_as_state", ignorenulls=True).over(within_w))
        .where(F.col("_as_kind") == 1)
    )

    # 2. carry-in from earlier buckets, computed on per-(key, bucket) summaries
    summary = ch.groupBy(*data_keys, "_as_b").agg(
        F.max_by("_as_state", F.struct("_as_t", "_as_ord")).alias("_as_state")
    )
    wanted = d.select(*data_keys, "_as_b").distinct()
    carry_w = Window.partitionBy(*data_keys).orderBy("_as_b", "_as_kind").rowsBetween(_UNB, 0)
    carry = (
        wanted.withColumn("_as_kind", F.lit(0))
        .withColumn("_as_state", F.lit(None).cast(state_type))
        .unionByName(summary.withColumn("_as_kind", F.lit(1)))
        .withColumn("_as_carry", F.last("_as_state", ignorenulls=True).over(carry_w))
        .where(F.col("_as_kind") == 0)
        .select(*data_keys, "_as_b", "_as_carry")
    )

    return (
        rows.join(carry, [*data_keys, "_as_b"], "left")
        .withColumn(name, F.coalesce(F.col("_as_in"), F.col("_as_carry"), fallback))
        .select(*data.columns, name)
    )


def _global_state(data: DataFrame, changes: DataFrame, ts: str, name: str, default: Column, width_us: int) -> DataFrame:
    """``asof_state`` for a rule without keys."""
    changes = changes.where(F.col("_as_b").isNotNull())
    last = changes.agg(F.max("_as_b")).first()[0]
    if last is None:
        return data.withColumn(name, default)
    in_time = Window.orderBy("_as_b")  # one small row per bucket with changes
    entry = F.struct("_as_t", "_as_ord", "_as_state")
    buckets = (
        changes.groupBy("_as_b")
        .agg(F.array_sort(F.collect_list(entry)).alias("_as_changes"))
        .withColumn("_as_carry", F.lag(F.element_at("_as_changes", -1)["_as_state"]).over(in_time))
        .withColumn("_as_next", F.coalesce(F.lead("_as_b").over(in_time), F.lit(last + 2)))
    )
    # Buckets without changes, and one for all later time, repeat the state that they start with.  In
    # long quiet stretches one row stands for a whole block of buckets.
    up, down = f"ceil((_as_b + 1) / {BLOCK})", f"floor(_as_next / {BLOCK})"
    state_after = F.element_at("_as_changes", -1)["_as_state"]
    blocks = buckets.where(f"{up} < {down}").select(
        F.explode(F.expr(f"sequence({up}, {down} - 1)")).alias("_as_block"), state_after.alias("_as_whole")
    )
    near = F.expr(
        f"IF({up} < {down}, array_union(sequence(_as_b, {up} * {BLOCK} - 1),"
        f" filter(sequence({down} * {BLOCK} - 1, _as_next - 1), b -> b >= {down} * {BLOCK})), sequence(_as_b, _as_next - 1))"
    )
    each = buckets.select("*", F.explode(near).alias("_as_at"))
    own = F.col("_as_at") == F.col("_as_b")
    rule = each.select(
        "_as_at", F.when(own, F.col("_as_carry")).otherwise(state_after).alias("_as_carry"), F.when(own, F.col("_as_changes")).alias("_as_changes"),
    )
    due = F.filter("_as_changes", lambda c: c["_as_t"] <= F.col(ts))
    state = F.coalesce(F.get(due, F.size(due) - 1)["_as_state"], F.col("_as_carry"), F.col("_as_whole"), default)
    place = F.when(F.col(ts).isNotNull(), F.least(time_bucket(ts, width_us), F.lit(last + 1)))
    placed = data.withColumn("_as_at", place).withColumn("_as_block", F.floor(F.col("_as_at") / BLOCK))
    found = placed.join(rule, "_as_at", "left").join(blocks, "_as_block", "left")
    return found.withColumn(name, state).select(*data.columns, name)
