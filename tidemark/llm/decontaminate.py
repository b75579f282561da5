"""Benchmark passages inside documents, found by winnowing.

Both sides keep the smallest hash of every run of six 5-word grams, so any ten words that they
share leave at least one common fingerprint.  Fingerprints are joined, each hit is extended word
by word, and it counts once it covers a whole window of ten words.  Items with fewer than ten
words are one window each and are looked up by the hash of all their words.

A bitmap of the benchmark's fingerprints, two megabytes whatever the benchmark's size, drops
nearly all document fingerprints before the join.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, map_texts
from tidemark.llm.words import gram_hashes, word_hashes

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM  # words on either side of a gram that a window around it can cover
FILTER_BITS = 24
PRINTS = "array<struct<size: int, gram: long, at: int, before: array<long>, after: array<long>>>"


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the first smallest gram of each run of ``REACH + 1`` grams."""
    if len(grams) <= REACH:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, REACH + 1)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _prints(words: np.ndarray, size: int, at: np.ndarray, grams: np.ndarray) -> list[dict]:
    """Fingerprints at the given positions; 5-word grams carry the nearest words on both sides."""
    signed, reach = words.view(np.int64), REACH if size == GRAM else 0
    return [
        {
            "size": size,
            "gram": gram,
            "at": i,
            "before": signed[max(i - reach, 0) : i][::-1].tolist(),
            "after": signed[i + size : i + size + reach].tolist(),
        }
        for i, gram in zip(at.tolist(), grams[at].view(np.int64).tolist())
    ]


def item_prints(items: DataFrame) -> DataFrame:
    """``(item_id, size, gram, before, after)`` of every item; ``size`` is below 0 for the windows
    of short items, so that they never meet the grams of longer ones."""

    def one(text: str | None) -> list[dict]:
        words = word_hashes(text)[:, 0]
        if len(words) >= WINDOW:
            grams = gram_hashes(words, GRAM)
            return _prints(words, GRAM, winnow(grams), grams)
        whole = _prints(words, len(words), np.arange(min(len(words), 1)), gram_hashes(words, len(words)))
        return [p | {"size": -p["size"]} for p in whole]

    found = map_texts(items, f"prints {PRINTS}", lambda: lambda texts: [[one(t) for t in texts]])
    return found.select("item_id", F.explode("prints").alias("print")).select("item_id", "print.*")


def gram_filter(prints: DataFrame) -> np.ndarray:
    """A bitmap with a set bit for each fingerprint modulo ``2 ** FILTER_BITS``."""
    slot = F.pmod("gram", F.lit(1 << FILTER_BITS)) + 1
    rows = (
        prints.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        first = (row["bucket"] - 1) * len(row["bits"])
        bitmap[first : first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def document_prints(docs: DataFrame, bitmap: np.ndarray, short: list[int]) -> DataFrame:
    """Add ``n_words`` and those fingerprints of each text that the bitmap has.

    ``short`` lists the word counts of the short items; windows of these sizes are looked up at
    every position."""

    def known(grams: np.ndarray) -> np.ndarray:
        slot = grams & np.uint64((1 << FILTER_BITS) - 1)
        return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def one(text: str | None) -> tuple[int, list[dict]]:
        words = word_hashes(text)[:, 0]
        grams = gram_hashes(words, GRAM)
        at = winnow(grams)
        found = _prints(words, GRAM, at[known(grams[at])], grams)
        for size in short:
            grams = gram_hashes(words, size)
            at = np.flatnonzero(known(grams))
            found += [p | {"size": -size} for p in _prints(words, size, at, grams)]
        return len(words), found

    return map_texts(
        docs, f"n_words long, prints {PRINTS}", lambda: lambda texts: zip(*map(one, texts))
    )


def _agreeing(side: str) -> Column:
    """How many of the nearest words on one side of a gram agree in document and item."""
    count = F.lit(0)
    for i in reversed(range(REACH)):
        same = F.get(F.col(f"d.{side}"), F.lit(i)) == F.get(F.col(f"i.{side}"), F.lit(i))
        count = F.when(same, count + 1).otherwise(0)
    return count


def find_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark windows in each document, one result row per input row.

    Returns ``doc_id, n_words, n_hit`` (words inside any occurrence of a window), ``spans`` (word
    positions of the hits, end exclusive, which may overlap) and ``items`` (ids of the items found,
    sorted as text).  Null and empty texts have no words.  A null item id marks words but is not
    listed.  With no items nothing is hit.
    """
    prints = item_prints(items.select(items["item_id"], items["text"].cast("string").alias("text")))
    short = [-r["size"] for r in prints.where("size < 0").select("size").distinct().collect()]
    source = id_and_text(docs).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    found = document_prints(source, gram_filter(prints), sorted(short))
    # Documents without fingerprints get a key of their own, which spreads them over the join.
    one = found.select("doc_id", "row", "n_words", F.explode_outer("prints").alias("p")).select(
        "doc_id", "row", "n_words", "p.at", "p.before", "p.after",
        F.coalesce("p.size", F.lit(0)).alias("size"), F.coalesce("p.gram", "row").alias("gram"),
    )
    joined = one.alias("d").join(
        prints.alias("i"),
        (F.col("d.gram") == F.col("i.gram")) & (F.col("d.size") == F.col("i.size")),
        "left",
    )
    left, right = _agreeing("before"), _agreeing("after")
    whole = F.col("i.size").isNotNull() & ((F.col("d.size") < 0) | (left + right >= REACH))
    start = F.when(F.col("d.size") < 0, F.col("d.at")).otherwise(F.col("d.at") - left)
    end = F.col("d.at") + F.abs("d.size") + F.when(F.col("d.size") < 0, 0).otherwise(right)
    hits = joined.select(
        "d.doc_id", "d.row", "d.n_words",
        F.when(whole, F.struct(start.alias("start"), end.alias("end"))).alias("span"),
        F.when(whole, F.col("i.item_id").cast("string")).alias("item"),
    )
    by_row = hits.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    return by_row.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")
