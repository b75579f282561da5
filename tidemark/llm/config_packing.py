"""Token sequences packed by a plan for the whole corpus, with documents cut only where they must be.

Only the histogram of piece lengths is planned, and it has as many entries as a sequence has places,
whatever the size of the corpus.  A configuration is a set of lengths that fits one sequence.  The
fewest sequences are a linear program over all configurations.  Multiplicative weights solve it:
lengths that lag behind get higher prices, and a knapsack over the prices finds the configurations to
use more.  Their numbers are rounded so that running totals are kept, and the few pieces left go
where they fit best.  Each piece then finds its place from its number among the pieces of its length,
so that all tasks place their pieces independently.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.common import id_and_text, saved
from tidemark.llm.packing import WIDTH, TokenBytes

STEP = 0.01  # share of a configuration's scarcest length that it gets at a time
BATCH = 32  # configurations between two knapsacks
INDEX_BITS = 48  # of a piece's number among those of its length

Configuration = tuple[tuple[int, int], ...]  # (length, copies)
Group = tuple[Configuration, int]  # sequences that are filled alike


def knapsack(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity the highest price that fits, and the length to take first for it."""
    backwards, size = price[::-1].copy(), len(price)
    best, first = np.zeros(size), np.zeros(size, np.int64)
    for room in range(1, size):
        sums = best[:room] + backwards[size - 1 - room : size - 1]
        at = sums.argmax()
        best[room], first[room] = sums[at], room - at
    return best, first


def solve(need: np.ndarray) -> dict[Configuration, float]:
    """How many sequences of each configuration cover ``need[length]`` pieces, as fractions."""
    covered, size = np.where(need > 0, 0.0, np.inf), len(need)
    used: dict[Configuration, float] = defaultdict(float)
    while (low := covered.min()) < 1:
        price = np.where(covered < 1, np.arange(size) * np.exp(low - covered), 0)
        best, first = knapsack(price)
        for length in np.argsort(covered, kind="stable")[:BATCH].tolist():
            if covered[length] >= 1:
                break
            pieces, room = Counter([length]), size - 1 - length
            while best[room] > 0:
                more = int(first[room])
                room -= more
                if price[more]:
                    pieces[more] += 1
            step = STEP * min(need[i] / n for i, n in pieces.items())
            used[tuple(sorted(pieces.items()))] += step
            for i, n in pieces.items():
                covered[i] += step * n / need[i]
    return used


def rounded(used: dict[Configuration, float], left: np.ndarray) -> list[Group]:
    """Whole numbers of sequences whose running total follows the fractions; takes their pieces from ``left``."""
    groups, total = [], 0.0
    for pieces, share in used.items():
        n = min(int(total + share) - int(total), *(int(left[i]) // k for i, k in pieces))
        total += share
        if n:
            groups.append((pieces, n))
            for i, k in pieces:
                left[i] -= n * k
    return groups


def best_fit(groups: list[Group], left: np.ndarray) -> list[Group]:
    """Put what is left, longest first, into the sequences with the least room that suffices."""
    capacity, by_room = len(left) - 1, defaultdict(list)

    def room(pieces: Configuration) -> int:
        return capacity - sum(i * k for i, k in pieces)

    for group in groups:
        by_room[room(group[0])].append(group)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            free = next((r for r in range(length, capacity) if by_room[r]), None)
            if free is None:
                copies = min(capacity // length, n)
                made, pieces = n // copies, ((length, copies),)
                n -= made * copies
                by_room[room(pieces)].append((pieces, made))
                continue
            pieces, there = by_room[free].pop()
            filled = min(n, there)
            n -= filled
            by_room[free - length].append((pieces + ((length, 1),), filled))
            if there > filled:
                by_room[free].append((pieces, there - filled))
    return [group for some in by_room.values() for group in some]


def plan(counts: np.ndarray) -> list[Group]:
    """Groups of sequences that hold exactly ``counts[length]`` pieces of each length."""
    left = counts.copy()
    full, left[-1] = int(left[-1]), 0
    groups = best_fit(rounded(solve(left), left), left)
    return groups + [(((len(counts) - 1, 1),), full)] * (full > 0)


class Places:
    """Where the plan puts the i-th piece of a length."""

    def __init__(self, groups: list[Group]):
        rows, sequence, taken = [], 0, Counter()
        for pieces, n in groups:
            offset = 0
            for length, copies in pieces:
                rows.append(((length << INDEX_BITS) + taken[length], copies, sequence, offset, length))
                taken[length] += copies * n
                offset += length * copies
            sequence += n
        self.start, self.copies, self.sequence, self.offset, self.length = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def __call__(self, length: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << INDEX_BITS) + index
        at = np.searchsorted(self.start, key, side="right") - 1
        sequence, copy = np.divmod(key - self.start[at], self.copies[at])
        return self.sequence[at] + sequence, self.offset[at] + copy * self.length[at]


def tokenized_pieces(docs: DataFrame, ranks_file: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids, part, nr``: pieces in order, numbered by task and length."""
    texts = id_and_text(docs)
    added = "piece int, start long, length long, ids binary, part int, nr long"
    schema = T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL(added).fields])
    arrow, end = to_arrow_schema(schema), end_id.to_bytes(WIDTH, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, seen = TokenBytes(ranks_file), TaskContext.get().partitionId(), Counter()

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = tokens.encode(text) + end
                total = len(ids) // WIDTH
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    length = stop - start
                    yield doc_id, piece, start, length, ids[start * WIDTH : stop * WIDTH], part, seen[length]
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1

        for batch in batches:
            for at in range(0, len(batch), 500):
                if columns := list(zip(*rows(batch.slice(at, 500)))):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return texts.mapInArrow(run, schema)


def pack(docs: DataFrame, ranks_file: str | None = None, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset`` of all pieces.

    A document is its token ids and then ``end_id``, which is all there is of a null or empty text.
    Only documents longer than ``capacity`` are cut, into pieces of that length; the first one has what
    remains.  ``ids`` holds unsigned little-endian 32-bit numbers.  Repeated rows are packed as often as
    they occur.  ``ranks_file`` is the byte-level vocabulary, by default ``byte_bpe_50k.tiktoken`` in the
    folder named by ``TOKENIZER_DIR``.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = saved(tokenized_pieces(docs, ranks_file, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")), "pieces")
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    places = Places(plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, index: pd.Series) -> pd.DataFrame:
        sequence, offset = places(length.to_numpy(), index.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(sizes.select("length", "part", earlier.alias("earlier")), ["length", "part"])
    return numbered.withColumn("place", place("length", F.col("earlier") + F.col("nr"))).select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.*"
    )
