"""Loading the event tables.

Every table is one parquet dataset ``<folder>/<name>.parquet``.  Times are read as
``timestamp`` (an instant); a ``timestamp_ntz`` column is reinterpreted as UTC so that
watermarks and windows accept it.  Filters and projections applied later are pushed into
the parquet scan by Catalyst, so callers never need to select columns up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    fixes = {
        f.name: F.expr(f"to_utc_timestamp(cast(`{f.name}` AS timestamp), current_timezone())")
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(fixes) if fixes else df
