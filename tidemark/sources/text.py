"""Text files: one string row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``value``, without its newline and
    otherwise unchanged.  Only ``\\n`` ends a line, so a stray carriage return stays in
    the text.  A JSON file read this way is just lines of text."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select("value")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """The same, as a stream of files arriving in ``path``.  Limit batches by bytes if files may be small."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(path).select("value")


def write_lines(
    df: DataFrame, path: str, file_column: str, order: list[str], value: str = "value", mode: str = "overwrite"
) -> None:
    """One text file per distinct ``file_column`` (a folder per value), lines in ``order``.

    Rows of one file are brought together by a shuffle on the file name and sorted within
    the partition; each ends with ``\\n``."""
    (
        df.repartition(file_column)
        .sortWithinPartitions(file_column, *order)
        .select(file_column, value)
        .write.mode(mode)
        .option("lineSep", "\n")
        .partitionBy(file_column)
        .text(path)
    )
