"""Entry points for advisor performance and book-of-business analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.plans.advisors import book, performance
from lastro.plans.advisors.performance import TOP_CLIENTS
from lastro.sources.tables import Tables


def advisor_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute growth, YTD inflow, trailing revenue, return on custody and rank per advisor."""
    return performance.advisor_trends(Tables(spark, folder).positions)


def top_clients_per_advisor(
    spark: SparkSession, folder: str, top: int = TOP_CLIENTS
) -> DataFrame:
    """Return each advisor's top clients per month, with their cumulative revenue share."""
    return performance.top_clients(Tables(spark, folder).positions, top)


def advisor_custody_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each advisor's monthly change in custody.

    The components are arrivals, departures, transfers, net inflow and market movement.
    """
    return performance.custody_bridge(Tables(spark, folder).positions)


def custody_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly cube of clients, custody and revenue by segment, person type and profession."""
    return book.custody_cube(Tables(spark, folder).positions)


def approx_custody_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize client custody per month and segment as percentiles, which are robust to outliers."""
    return book.custody_percentiles(Tables(spark, folder).positions)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retained clients and their custody for each monthly activation cohort."""
    return book.cohort_retention(Tables(spark, folder).positions)
