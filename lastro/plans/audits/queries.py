"""Entry points for the audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.feeds import FEEDS
from lastro.operators.relational import union_all
from lastro.plans.audits import records, totals
from lastro.runtime import map_concurrently
from lastro.sources.tables import Tables


def advisor_office_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the advisors' traded volume and cash against the office totals."""
    return totals.advisor_office_reconciliation(*Tables(spark, folder).facts)


def totals_versus_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported totals with the sum of the components shown in the stacked charts."""
    tables = Tables(spark, folder)
    return totals.totals_versus_parts(tables.positions, tables.balances)


def custody_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Find each client's missing months and opening balances that differ from the previous close."""
    return records.custody_continuity(Tables(spark, folder).positions)


def repeated_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate fact rows and measure how much they inflate the reports."""
    tables = Tables(spark, folder)
    return union_all(
        map_concurrently(
            spark,
            lambda feed: records.find_duplicate_rows(tables.read(feed.table), feed),
            FEEDS,
        )
    )


def unmatched_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts missing from the client report, with the reason and unreported activity."""
    return records.unmatched_accounts(*Tables(spark, folder).facts)
