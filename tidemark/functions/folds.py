"""Custom aggregates whose partial results can be merged.

A ``Fold`` names a state and how to add a row to it, merge two states and read the result.  The result
must not depend on the order of the rows or on how they are split.  Spark then runs it like a built-in
aggregate: every task folds its own rows, and only states travel.

* ``fold``          one result per group; a group is never held together anywhere
* ``running_fold``  one result per row, over the key's rows up to it, as a prefix scan over time
                    buckets: each bucket starts from the merged state of the buckets before it, so
                    that a busy key is spread over tasks and work grows with its rows
"""

from __future__ import annotations

import math
import pickle
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Ship the aggregates to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES_PER_TASK = 100_000  # a task hands on its states when it holds more
BUCKET, STATE, HEAD = "_fold_bucket", "_fold_state", "_fold_head"


@dataclass(frozen=True)
class Fold:
    """``add`` and ``merge`` may change and return their first argument; ``finish`` may not keep it."""

    start: Callable[[], Any]
    add: Callable[[Any, tuple], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def _fields(df: DataFrame, names: Sequence[str]) -> list[T.StructField]:
    return [df.schema[name] for name in names]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while some := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)


def _partial_states(df: DataFrame, keys: Sequence[str], values: Sequence[str], how: Fold) -> DataFrame:
    """``keys`` and the pickled state of each task's rows."""
    schema = T.StructType([*_fields(df, keys), T.StructField(STATE, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def states() -> Iterator[tuple]:
            found: dict[tuple, Any] = {}
            for row in _rows(batches):
                key = row[: len(keys)]
                found[key] = how.add(found[key] if key in found else how.start(), row[len(keys) :])
                if len(found) > STATES_PER_TASK:
                    yield from ((*k, pickle.dumps(s)) for k, s in found.items())
                    found.clear()
            yield from ((*k, pickle.dumps(s)) for k, s in found.items())

        return _batches(states(), schema)

    return df.select(*keys, *values).mapInArrow(run, schema)


def _dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartition(*keys) if keys else df.repartition(1)


def fold(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], how: Fold, return_type: str, name: str = "value"
) -> DataFrame:
    """``keys`` and ``name``: the aggregate of the ``values`` of each group.  Null keys form a group."""
    keys = list(keys)
    schema = T.StructType([*_fields(df, keys), *T.StructType.fromDDL(f"{name} {return_type}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for key, same in groupby(_rows(batches), key=itemgetter(slice(len(keys)))):
                state = how.start()
                for row in same:
                    state = how.merge(state, pickle.loads(row[-1]))
                yield *key, how.finish(state)

        return _batches(results(), schema)

    states = _dealt(_partial_states(df, keys, values, how), keys)
    return (states.sortWithinPartitions(*keys) if keys else states).mapInArrow(run, schema)


def running_fold(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str], bucket: Column, how: Fold,
    return_type: str, name: str,
) -> DataFrame:
    """Add ``name``: the aggregate of the ``values`` of the key's rows up to this one in ``order``.

    ``bucket`` must rise with the order, like a time bucket of its first column.  Only one state per key
    and bucket is merged along the whole history of a key."""
    keys = list(keys)
    rows = df.withColumn(BUCKET, bucket)
    states = _partial_states(rows, [*keys, BUCKET], values, how)
    kept_columns, state_schema = len(df.columns), states.schema

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def before() -> Iterator[tuple]:
            for key, history in groupby(_rows(batches), key=itemgetter(slice(len(keys)))):
                state = how.start()
                for at, same in groupby(history, key=itemgetter(len(keys))):
                    yield *key, at, pickle.dumps(state)
                    for row in same:
                        state = how.merge(state, pickle.loads(row[-1]))

        return _batches(before(), state_schema)

    carried = _dealt(states, keys).sortWithinPartitions(*keys, BUCKET).mapInArrow(carry, state_schema)
    schema = T.StructType([*df.schema.fields, *T.StructType.fromDDL(f"{name} {return_type}").fields])
    made = to_arrow_schema(schema).field(kept_columns).type

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = how.start()
        for batch in batches:
            found, own = [], [batch.column(batch.schema.get_field_index(v)).to_pylist() for v in values]
            heads, carried_in = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (HEAD, STATE))
            for head, begin, row in zip(heads, carried_in, zip(*own)):
                if head:  # the first row of each key and bucket brings the state so far
                    state = pickle.loads(begin)
                else:
                    state = how.add(state, row)
                    found.append(how.finish(state))
            kept = batch.filter(pa.array([not head for head in heads], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*kept.columns[:kept_columns], pa.array(found, made)], names=schema.names)

    both = rows.withColumn(HEAD, F.lit(False)).unionByName(carried.withColumn(HEAD, F.lit(True)), allowMissingColumns=True)
    in_order = both.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, F.desc(HEAD), *order)
    return in_order.select(*df.columns, HEAD, STATE).mapInArrow(scan, schema)


def _rank(order: tuple) -> tuple:
    """An order in which nulls come first, as Spark sorts them."""
    return tuple((v is not None, v) for v in order)


def latest_by() -> Fold:
    """The last value of each non-null field, as a map; rows are ``(field, value, *order)``."""

    def add(state: dict, row: tuple) -> dict:
        field, value, *order = row
        if field is not None and (field not in state or _rank(state[field][1:]) <= _rank(order)):
            state[field] = (value, *order)
        return state

    def merge(state: dict, other: dict) -> dict:
        for field, entry in other.items():
            add(state, (field, *entry))
        return state

    return Fold(dict, add, merge, lambda state: [(field, state[field][0]) for field in sorted(state)])


def quantiles(percents: Sequence[int], error: float = 0.005) -> Fold:
    """The count and then the nearest-rank quantiles of non-negative numbers, as ``n`` and ``q<percent>``.

    Numbers are counted in classes whose bounds grow by a fixed factor, so that a state holds as many
    counts as the numbers span classes, and each quantile is within ``error`` of the exact one, as a
    share of it.  Numbers up to 1e-9 count as 0, nulls are left out."""
    growth = math.log((1 + error) / (1 - error))

    def add(state: Counter, row: tuple) -> Counter:
        if row[0] is not None:
            state[None if row[0] <= 1e-9 else math.ceil(math.log(row[0]) / growth)] += 1
        return state

    def merge(state: Counter, other: Counter) -> Counter:
        state.update(other)
        return state

    def finish(state: Counter) -> dict:
        n, seen, found = state.total(), 0, {}
        wanted = [(p, -(-p * n // 100)) for p in sorted(percents)]
        for at in sorted(state, key=lambda c: (c is not None, c)):
            seen += state[at]
            while wanted and wanted[0][1] <= seen:
                middle = 0.0 if at is None else 2 * math.exp(at * growth) / (1 + math.exp(growth))
                found[f"q{wanted.pop(0)[0]}"] = middle
        return {"n": n} | found

    return Fold(Counter, add, merge, finish)
