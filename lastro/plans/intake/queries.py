"""Entry points for inspecting incoming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.feeds import (
    BALANCES,
    FEEDS,
    ORDER_FEEDS,
    POSITIONS,
    RF_ORDERS,
    RV_ORDERS,
    Feed,
)
from lastro.operators.relational import union_all
from lastro.plans.intake import archive, cleaning, deliveries, files
from lastro.plans.trading.orders import all_orders
from lastro.runtime import create_scratch_folder
from lastro.schema import ADVISOR, CLIENT, FILE_NAME, LEDGER, WORKBOOKS
from lastro.sources.tables import Tables


def scan_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """List report files with their kind, data date and size, flagging the latest per kind."""
    return files.list_report_files(Tables(spark, folder).read(WORKBOOKS))


def detect_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check each report file against the ledger and return whether it needs loading and why."""
    tables = Tables(spark, folder)
    reports = files.report_files(tables.read(WORKBOOKS))
    comparison = files.compare_with_ledger(
        reports, tables.read(LEDGER), tables.balances
    )
    return comparison.select(
        FILE_NAME, "kind", "drift_micros", "status", "should_process"
    )


def scan_xlsx_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return all non-empty report workbook cells, with text and numbers in separate columns."""
    return archive.extract_sheet_cells(Tables(spark, folder).read(WORKBOOKS))


def audit_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift: missing or duplicate headers, and unknown ones a load would ignore."""
    return archive.find_header_issues(Tables(spark, folder).read(WORKBOOKS))


def ingest_position_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest all position workbooks into one typed table and record unreadable files."""
    return _ingest(spark, folder, output, POSITIONS)[POSITIONS.kind]


def ingest_balance_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest all cash balance workbooks into one typed table and record unreadable files."""
    return _ingest(spark, folder, output, BALANCES)[BALANCES.kind]


def ingest_order_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest all order workbooks into one typed table per kind and return their union."""
    published = _ingest(spark, folder, output, *ORDER_FEEDS)
    return all_orders(published[RF_ORDERS.kind], published[RV_ORDERS.kind]).select(
        FILE_NAME,
        "sheet_row",
        "kind",
        "data_ordem",
        ADVISOR,
        CLIENT,
        F.col("tipo_ativo").alias("tipo"),
        "ticker",
        "quantidade",
        "volume",
        "receita",
        "taxa_cliente",
    )


def clean_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all raw position rows into typed rows."""
    return _read_cleaned_feed(spark, folder, POSITIONS)


def clean_rf_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw fixed-income orders from each delivery's latest month."""
    return _read_cleaned_feed(spark, folder, RF_ORDERS)


def clean_rv_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw variable-income orders from each delivery's latest month."""
    return _read_cleaned_feed(spark, folder, RV_ORDERS)


def clean_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all raw cash balance rows, taking the date from the file name."""
    return _read_cleaned_feed(spark, folder, BALANCES)


def rejected_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw position rows that any load would reject, with reasons to send to the broker."""
    return cleaning.rejected_rows(Tables(spark, folder).read(POSITIONS.raw), POSITIONS)


def cell_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, missing and invalid cells per delivery and column, with an invalid example."""
    tables = Tables(spark, folder)
    return union_all(
        deliveries.cell_quality(tables.read(feed.raw), feed) for feed in FEEDS
    )


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run each delivery, counting the rows that loading it would drop, delete and insert."""
    tables = Tables(spark, folder)
    return union_all(
        deliveries.load_summary(tables.read(feed.raw), tables.read(feed.table), feed)
        for feed in FEEDS
    )


def position_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients that the latest position reports would add, remove or restate."""
    tables = Tables(spark, folder)
    return deliveries.position_restatement(tables.read(POSITIONS.raw), tables.positions)


def order_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variable-income orders that the latest reports would add or cancel."""
    tables = Tables(spark, folder)
    return deliveries.order_restatement(tables.read(RV_ORDERS.raw), tables.rv_orders)


def _read_cleaned_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    clean_fn = cleaning.latest_month_orders if feed.holds_orders else cleaning.clean
    return cleaning.select_with_lineage(
        clean_fn(Tables(spark, folder).read(feed.raw), feed), feed
    )


def _ingest(
    spark: SparkSession, folder: str, output: str | None, *feeds: Feed
) -> dict[str, DataFrame]:
    workbooks = Tables(spark, folder).read(WORKBOOKS)
    return archive.ingest(
        workbooks, feeds, output or create_scratch_folder(spark, "archive")
    )
