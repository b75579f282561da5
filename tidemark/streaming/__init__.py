"""Structured Streaming forms of the operators.

Each function takes streaming DataFrames (from Kafka, files or any other source) and
returns a streaming DataFrame to be written in append mode unless stated otherwise.  Late
rows - those at or below the watermark they meet - are dropped by Spark and counted in the
query progress as ``numRowsDroppedByWatermark``."""
