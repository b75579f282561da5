"""Message-bus payloads: raw values, JSON decoding into typed log rows, and rejects.

A message is named by (topic, partition, offset); the same message delivered twice is one
message.  Decoding uses a fixed schema (no inference) and Spark's permissive JSON parser
with a corrupt-record column, so a bad message is routed to the reject output instead of
failing the job - or fails it on request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = ["topic", "kafka_partition", "msg_offset"]

# The four fields kept from a log message, as (JSON field, output column).
LOG_FIELDS = [
    ("activity", "activity"),
    ("unified_time", "unified_time"),
    ("pguid", "process_global_uid"),
    ("agent_id", "agent_id"),
]

_CORRUPT = "_corrupt_record"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topics`` as a stream, with Kafka's columns renamed to ours.

    ``earliest`` reads every retained message; ``latest`` starts at the end when the query has
    no checkpoint (afterwards the checkpoint decides).  Messages that expired unread fail it."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return as_messages(raw)


def as_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source columns to (topic, kafka_partition, msg_offset, msg_key, value, msg_ts)."""
    return kafka_rows.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position; a redelivered message (an exact copy) counts once.
    In a stream this keeps per-position state, bounded by a watermark when one is set."""
    return messages.dropDuplicates(POSITION)


def raw_values(messages: DataFrame) -> DataFrame:
    """Message values as text, untouched."""
    return distinct_messages(messages).select(*POSITION, "value")


def _decoded(messages: DataFrame) -> DataFrame:
    """Add ``_j``, the wanted fields of a value that is exactly one JSON object, else null.

    The parser stops behind the first complete value, so the text is parsed as the only element of
    an array, where anything after it is an error, a second element or closes the array.  As the only
    field of an object, text that closes the array is an error too."""
    fields = T.StructType([T.StructField(src, T.StringType()) for src, _ in LOG_FIELDS])
    schema = T.StructType([T.StructField("r", T.ArrayType(fields)), T.StructField(_CORRUPT, T.StringType())])
    options = {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    }
    parsed = F.from_json(F.concat(F.lit('{"r":['), F.col("value"), F.lit("]}")), schema, options)
    alone = F.from_json(F.concat(F.lit('{"r":'), F.col("value"), F.lit("}")), f"r string, {_CORRUPT} string", options)
    whole = F.col("_p.r").isNotNull() & F.col(f"_p.{_CORRUPT}").isNull() & (F.size("_p.r") == 1)
    one = whole & alone[_CORRUPT].isNull()
    return messages.withColumn("_p", parsed).withColumn("_j", F.when(one, F.get("_p.r", F.lit(0)))).drop("_p")


def _whole_millis(text: Column) -> Column:
    """A JSON number, or a string of digits, as a whole number; null for any other string."""
    quoted = F.col("value").rlike(r'"unified_time"\s*:\s*"')
    plain = text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z") | (text.rlike(r"^-?[0-9]") & ~quoted)
    return F.when(plain, text.try_cast("decimal(38,0)"))


def _is_object(decoded: DataFrame):
    return F.col("_j").isNotNull()


def decode_logs(messages: DataFrame, fail_on_reject: bool = False) -> DataFrame:
    """Typed log rows of every message whose value is a JSON object.

    String fields keep their decoded text; a non-string JSON value gives its JSON text.
    ``unified_time`` is a JSON number or numeric string rounded half up to whole
    milliseconds, null when missing or not numeric."""
    d = _decoded(messages)
    if fail_on_reject:
        d = d.withColumn(
            "_j", F.when(_is_object(d), F.col("_j")).otherwise(F.raise_error(F.concat(F.lit("undecodable message at offset "), F.col("msg_offset").cast("string"))))
        )
    out = []
    for src, dst in LOG_FIELDS:
        c = F.col(f"_j.{src}")
        out.append((_whole_millis(c) if dst == "unified_time" else c).alias(dst))
    return d.where(_is_object(d)).select(*[c for c in messages.columns if c in POSITION], *out)


def rejects(messages: DataFrame) -> DataFrame:
    """Messages whose value is null, empty, not JSON, truncated, or JSON but not an object."""
    d = _decoded(messages)
    return d.where(~_is_object(d)).select(*POSITION, F.col("value").alias("raw_value"))


def publishable(df: DataFrame, value: str) -> DataFrame:
    """Rows shaped as messages with a value and no key."""
    return df.select(F.lit(None).cast("string").alias("msg_key"), F.col(value).cast("string").alias("value"))


def publish(df: DataFrame, bootstrap_servers: str, topic: str) -> int:
    """Write (msg_key, value) rows to a topic; returns the number of messages written.

    The number is counted while writing.  Delivery is at least once: a retried task may publish a
    message again."""
    written = Observation()
    (
        df.observe(written, F.count(F.lit(1)).alias("n"))
        .select(F.col("msg_key").alias("key"), F.col("value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
    return written.get["n"]
