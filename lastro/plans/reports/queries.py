"""Entry points for the published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.plans.reports import monthly
from lastro.sources.tables import Tables


def advisor_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return custody, inflow, revenue, client counts, traded volume and cash per month and advisor."""
    return monthly.advisor_monthly(Tables(spark, folder).facts)


def office_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the advisor report's measures for the whole office, per month."""
    return monthly.office_monthly(Tables(spark, folder).facts)
