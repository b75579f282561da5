"""Extension points for user logic that built-in expressions cannot state.

Prefer ``Column`` expressions: they stay in the JVM and in generated code.  These hooks run
Python on Arrow batches (never row at a time) and keep Spark in charge of partitioning:

* ``scalar``         one value per row (a vectorised ``pandas_udf``)
* ``expand_rows``    any number of rows per input row (``mapInPandas``)
* ``fold``           a custom aggregate per group (grouped-aggregate ``pandas_udf``)
* ``per_window``     a function over all rows of each (key, window) (``applyInPandas``)
* ``per_window_pair`` a function over both sides' rows of each (key, window) (``cogroup``)

Keyed stateful logic on streams lives in ``tidemark.streaming.stateful``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import with_window

# Ship the wrappers to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scalar(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(series, ...) -> series`` as a column function evaluated on Arrow batches."""
    return F.pandas_udf(fn, return_type)


def expand_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may return any number of rows per input row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def fold(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.Series], object], value: str, return_type: str,
         name: str = "value") -> DataFrame:
    """One custom aggregate ``fn(series) -> scalar`` of ``value`` per group of ``keys``."""
    def aggregate(values: pd.Series) -> float:  # a scalar result makes this a grouped aggregate
        return fn(values)

    udaf = F.pandas_udf(aggregate, return_type)
    return df.groupBy(*keys).agg(udaf(F.col(value)).alias(name))


def per_window(
    df: DataFrame, keys: Sequence[str], ts: str, size: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
    slide: str | None = None,
) -> DataFrame:
    """``fn`` over every row of each (keys, window); the frame passed in carries
    ``window_start`` and ``window_end``.  A group is loaded whole into one Python worker, so
    use it for windows of bounded size."""
    return with_window(df, ts, size, slide).groupBy(*keys, "window_start").applyInPandas(fn, schema)


def per_window_pair(
    left: DataFrame, right: DataFrame, key: str, ts: str, size: str,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """``fn(left_rows, right_rows)`` for each (key, tumbling window) present on either side;
    a side without rows arrives as an empty frame."""
    lw = with_window(left, ts, size).groupBy(key, "window_start")
    rw = with_window(right, ts, size).groupBy(key, "window_start")
    return lw.cogroup(rw).applyInPandas(fn, schema)
