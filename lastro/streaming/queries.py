"""Entry points for the streaming queries.

Each query processes the available files in the tables under ``folder``, updates the warehouse at
``output`` and returns the resulting table. Rerunning with the same output resumes from the
checkpoint. Without an output, the query starts from the beginning in a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.feeds import (
    BALANCES,
    POSITIONS,
    RF_ORDERS,
    RV_ORDERS,
    WAREHOUSE_TABLES,
    Feed,
)
from lastro.functions.amounts import or_zero
from lastro.plans.loading.setup import fact_rows, initialize_warehouse
from lastro.schema import FILE_NAME, MONTH, WORKBOOKS
from lastro.sources.tables import Tables
from lastro.streaming import aggregates, report_files, report_rows


def stream_report_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream workbooks into a new warehouse and return each file's load status."""
    source = Tables(spark, folder)
    warehouse = initialize_warehouse(source, output)
    report_files.start(
        warehouse, source.stream(WORKBOOKS), heed_ledger=False
    ).awaitTermination()
    return report_files.file_statuses(warehouse)


def watch_with_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream workbooks into an existing warehouse and return each file's status and monthly totals."""
    source = Tables(spark, folder)
    warehouse = initialize_warehouse(source, output, WAREHOUSE_TABLES)
    report_files.start(warehouse, source.stream(WORKBOOKS)).awaitTermination()
    kind = F.expr("substring(table_name, 4) AS kind")
    monthly_totals = fact_rows(warehouse).groupBy(kind, MONTH)
    monthly_totals = monthly_totals.agg(
        F.count("*").alias("rows"), F.sum("amount").alias("sum")
    )
    statuses = report_files.file_statuses(warehouse).join(
        monthly_totals, ["kind", MONTH], "left"
    )
    total_columns = or_zero("rows").alias("month_rows"), or_zero("sum").alias(
        "month_amount"
    )
    return statuses.select(FILE_NAME, "kind", MONTH, "status", *total_columns)


def stream_position_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream position rows into the fact table, keeping the latest delivery for each month."""
    return _stream_feed_rows(spark, folder, output, POSITIONS)


def stream_order_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream overlapping variable-income reports into the fact table."""
    return _stream_feed_rows(spark, folder, output, RV_ORDERS)


def stream_traded_volume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate streamed orders into monthly traded volume and order revenue per advisor."""
    source = Tables(spark, folder)
    warehouse = initialize_warehouse(source, output)
    orders = source.stream(RF_ORDERS.table), source.stream(RV_ORDERS.table)
    aggregates.start_traded_volume(warehouse, *orders).awaitTermination()
    return aggregates.TRADED_VOLUME.read(warehouse)


def stream_latest_balance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest cash balance for each account from streamed cash reports."""
    source = Tables(spark, folder)
    warehouse = initialize_warehouse(source, output)
    aggregates.start_latest_balances(
        warehouse, source.stream(BALANCES.raw)
    ).awaitTermination()
    return aggregates.LATEST_BALANCES.read(warehouse).select(
        *BALANCES.columns, FILE_NAME
    )


def _stream_feed_rows(
    spark: SparkSession, folder: str, output: str | None, feed: Feed
) -> DataFrame:
    source = Tables(spark, folder)
    warehouse = initialize_warehouse(source, output, [feed.table])
    report_rows.start(warehouse, feed, source.stream(feed.raw)).awaitTermination()
    return warehouse.read(feed.table).drop("id", MONTH)
