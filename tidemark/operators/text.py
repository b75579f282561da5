"""Tokenising text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import java_split_tokens
from tidemark.functions.scan import running_count


def tokenize(lines: DataFrame, line_id: str = "line_id", text: str = "value") -> DataFrame:
    """One row per token: ``line_id``, 1-based ``pos``, ``word`` and ``one`` = 1.

    Splits on single spaces only (see ``java_split_tokens``); case, punctuation and Unicode
    are kept.  A narrow ``posexplode``: no shuffle."""
    return lines.select(
        line_id, F.posexplode(java_split_tokens(text)).alias("pos", "word")
    ).select(
        line_id, (F.col("pos") + 1).cast("int").alias("pos"), "word", F.lit(1).cast("bigint").alias("one")
    )


def word_count(tokens: DataFrame) -> DataFrame:
    """Final count per word; partial aggregation before the shuffle absorbs frequent words."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_running(tokens: DataFrame, lines_per_bucket: int = 65_536) -> DataFrame:
    """Each token with ``count``: tokens equal to its word so far in (line_id, pos) order.

    A frequent word (the empty word, "the") would put a large share of all tokens into one
    window partition, so the count is a two-level prefix scan over line-id buckets."""
    bucket = F.floor(F.col("line_id") / F.lit(lines_per_bucket)).cast("bigint")
    return running_count(tokens, ["word"], ["line_id", "pos"], bucket, name="count").select(
        "line_id", "pos", "word", "count"
    )
