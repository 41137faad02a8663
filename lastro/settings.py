"""Session-wide job settings. Pass them like any other Spark configuration property."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

SERIAL_DATE_EPOCH_KEY = "spark.lastro.serialDayZero"
BLOCK_ROWS = "spark.lastro.blockRows"
WRITER_TIMEOUT_KEY = "spark.lastro.writerWaitSeconds"
STREAM_BUCKETS_KEY = "spark.lastro.streamBuckets"


def get_serial_date_epoch(spark: SparkSession) -> date:
    """Return the epoch used to convert raw serial numbers to dates.

    The default matches the office's historical data. Spreadsheet programs use 1899-12-30.
    """
    return date.fromisoformat(spark.conf.get(SERIAL_DATE_EPOCH_KEY, "1899-12-31"))


def block_rows(spark: SparkSession) -> int:
    """Return the row count below which an ordered group is not worth splitting across tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "5000"))


def get_writer_timeout(spark: SparkSession) -> float:
    """Return the timeout, in seconds, for acquiring the warehouse's writer lease."""
    return float(spark.conf.get(WRITER_TIMEOUT_KEY, "600"))


def get_stream_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for streaming upsert tables. It is fixed once a table exists."""
    return int(spark.conf.get(STREAM_BUCKETS_KEY, "32"))
