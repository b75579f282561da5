"""Filtering by rules that change over time: a global on/off switch and an allow list.

A data row is judged by the rule as of its own time (the latest change at or before it;
changes at the same time apply first).  Both gates are as-of lookups (see
``tidemark.functions.asof``), so neither the rule history nor a hot key lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.asof import asof_state


def switch_state(
    df: DataFrame, switches: DataFrame, ts: str, name: str = "_open",
    switch_ts: str = "ts", is_open: str = "is_open", change_id: str = "change_id", default_open: bool = True,
    width_us: int = 3_600_000_000,
) -> DataFrame:
    """Add ``name``: whether the global switch is open at the row's time.

    Rows look the state up in a table with one row per hour between changes."""
    return asof_state(
        df, switches, ts, switch_ts, is_open, name,
        change_order=[change_id], default=F.lit(default_open), width_us=width_us,
    )


def switch_gate(df: DataFrame, switches: DataFrame, ts: str = "ts", **kw) -> DataFrame:
    """Rows that meet an open switch (open before the first switch by default)."""
    return switch_state(df, switches, ts, "_open", **kw).where(F.col("_open")).drop("_open")


def allow_list_filter(
    df: DataFrame, changes: DataFrame, key: str, ts: str = "ts",
    change_key: str = "id", change_ts: str = "ts", op: str = "op", change_id: str = "change_id",
) -> DataFrame:
    """Rows whose key is on the allow list at the row's time: ``op`` true adds the id, false
    removes it, null is ignored; ids never added are denied."""
    return (
        asof_state(
            df, changes, ts, change_ts, op, "_allowed",
            data_keys=[key], change_keys=[change_key], change_order=[change_id], default=F.lit(False),
        )
        .where(F.col("_allowed"))
        .drop("_allowed")
    )


def two_level_gate(df: DataFrame, switches: DataFrame, changes: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """The switch first, then the allow list."""
    return allow_list_filter(switch_gate(df, switches, ts), changes, key, ts)


def gate_outcome(df: DataFrame, switches: DataFrame, changes: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """Every row with what the two gates make of it as ``outcome``: ``closed`` by the switch, else ``unlisted``
    (its key has no allow-list change yet), ``removed`` from the list, or ``passed``."""
    judged = asof_state(
        switch_state(df, switches, ts), changes, ts, "ts", "op", "_listed",
        data_keys=[key], change_keys=["id"], change_order=["change_id"],
    )
    listed = F.col("_listed")
    outcome = F.when(~F.col("_open"), "closed").when(listed.isNull(), "unlisted").when(listed, "passed").otherwise("removed")
    return judged.withColumn("outcome", outcome).drop("_open", "_listed")


def gate_with_markers(passed: DataFrame, switches: DataFrame, marker_columns: dict) -> DataFrame:
    """Passing rows flagged ``is_marker`` false plus one marker row per switch message."""
    markers = switches.select(F.lit(True).alias("is_marker"), *[v.alias(k) for k, v in marker_columns.items()])
    return passed.withColumn("is_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
