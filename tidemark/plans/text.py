"""Jobs over text lines: tokens and word counts, reading text files, publishing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import text
from tidemark.session import scratch_path
from tidemark.sources import messages, text as text_files
from tidemark.sources.tables import read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(lines(spark, folder))


# Java-style split on ' ': trailing empty tokens dropped, an empty line gives one empty token.
_TOKENS_SQL = """
WITH t AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
u AS (SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t)
"""

TOKENIZE_SQL = _TOKENS_SQL + "SELECT line_id, pos, word, CAST(1 AS BIGINT) AS one FROM u"


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(text.tokenize(lines(spark, folder)))


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM u GROUP BY word"


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count_running(text.tokenize(lines(spark, folder)))


WORD_COUNT_RUNNING_SQL = _TOKENS_SQL + """
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count FROM u
"""


def text_files_of(spark: SparkSession, folder: str) -> str:
    """Write each file of ``text_lines`` as a UTF-8 text file and return the folder."""
    path = scratch_path(spark, "text-files")
    text_files.write_lines(lines(spark, folder), path, "file_name", ["line_no", "line_id"])
    return path


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    return text_files.read_lines(spark, text_files_of(spark, folder))


TEXT_SCAN_SQL = "SELECT value FROM text_lines"


def text_to_kafka_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shaped as keyless messages.  ``tidemark.sources.messages.publish`` writes them
    to a topic and reports the count."""
    return messages.publishable(lines(spark, folder), "value")


TEXT_TO_KAFKA_PUBLISH_SQL = "SELECT CAST(NULL AS VARCHAR) AS msg_key, value FROM text_lines"
