"""Entry points for the jobs that modify a warehouse.

Each job reads raw reports and stored tables from ``folder`` and writes to the warehouse at
``output``, first initializing missing tables from the stored ones. Without an output, the job is a
dry run against a copy in scratch space.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.feeds import (
    BALANCES,
    FEEDS,
    ORDER_FEEDS,
    POSITIONS,
    RF_ORDERS,
    RV_ORDERS,
    WAREHOUSE_TABLES,
    Feed,
)
from lastro.functions.amounts import or_zero, total
from lastro.plans.intake import cleaning, files
from lastro.plans.loading import history, inboxes, setup
from lastro.plans.reports import monthly
from lastro.schema import (
    ASSET_TYPES,
    CLIENT,
    FILE_NAME,
    LEDGER,
    LINE_NUMBER,
    MODIFIED_AT,
    MONTH,
    PROFESSIONS,
    WORKBOOKS,
)
from lastro.sources.tables import Tables

# A fixed run time makes dry runs reproducible. The loaders record wall-clock time.
DRY_RUN_TIME = datetime(2025, 1, 12)


def load_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load every delivery in arrival order and return the run history."""
    source = Tables(spark, folder)
    warehouse = setup.initialize_warehouse(source, output, WAREHOUSE_TABLES)
    history.load_in_order(warehouse, source)
    return history.read_numbered_runs(warehouse)


def register_professions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the professions lookup table, initializing it from the source if missing."""
    source = Tables(spark, folder)
    warehouse = setup.initialize_warehouse(source, output, [PROFESSIONS])
    positions = cleaning.clean(source.read(POSITIONS.raw), POSITIONS)
    return warehouse.read(PROFESSIONS)


def register_asset_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the asset types lookup table, initializing it from the source if missing."""
    source = Tables(spark, folder)
    warehouse = setup.initialize_warehouse(source, output, [ASSET_TYPES])
    orders = {
        feed: cleaning.latest_month_orders(source.read(feed.raw), feed)
        for feed in ORDER_FEEDS
    }
    return warehouse.read(ASSET_TYPES)


def cluster_by_month_advisor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the fact tables by month, advisor and date, and return a summary per advisor."""
    source = Tables(spark, folder)
    warehouse = setup.initialize_warehouse(source, output)
    setup.cluster_facts(source, warehouse)
    return setup.summarize_facts_by_advisor(warehouse)


def _with_table_name(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("table_name", F.concat(F.lit("tb_"), "kind"))
