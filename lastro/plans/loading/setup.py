"""Create the warehouse tables and maintain their file layout."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.feeds import FEEDS, WAREHOUSE_TABLES
from lastro.functions.amounts import total
from lastro.operators.relational import union_all
from lastro.runtime import map_concurrently, create_scratch_folder
from lastro.schema import ADVISOR, CLIENT, MONTH, Table
from lastro.sources.tables import Tables
from lastro.sources.warehouse import Warehouse


def create_tables(
    warehouse: Warehouse,
    source: Tables | None = None,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
) -> None:
    """Create missing tables, seeded from ``source`` if given and empty otherwise.

    Existing single-file tables and fact tables not partitioned by month are rewritten, with the
    same rows, in the layout that loads require. All changes are committed atomically.
    """

    def create_table(table: Table) -> None:
        origin = warehouse if warehouse.has(table) or not source else source
        txn.fill(table, origin.read(table))

    with warehouse.writing():
        if pending := [table for table in tables if not warehouse.is_laid_out(table)]:
            with warehouse.change() as txn:
                map_concurrently(warehouse.spark, create_table, pending)


def initialize_warehouse(
    source: Tables, root: str | None, tables: Iterable[Table] = ()
) -> Warehouse:
    """Return the warehouse at ``root``, seeding any missing ``tables`` from ``source``.

    Without a root, create a warehouse in scratch space for a dry run. ``source``
    is never modified, unless it is the warehouse itself.
    """
    warehouse = Warehouse(
        source.spark, root or create_scratch_folder(source.spark, "warehouse")
    )
    create_tables(warehouse, source, tables)
    return warehouse


def cluster_facts(source: Tables, warehouse: Warehouse) -> None:
    """Rewrite the fact tables of ``source``, which may be the warehouse itself, for data skipping.

    Tables are partitioned by month, and each file covers a range sorted by advisor, then date.
    Parquet statistics then let a lookup skip the other files. The id is the last range partitioning
    key, so even a single advisor and day can be spread across many tasks.
    """

    def rewrite_table(table: Table) -> None:
        df = source.read(table).repartitionByRange(MONTH, *table.sorted_by, "id")
        txn.overwrite(table, df)

    with warehouse.change() as txn:
        map_concurrently(warehouse.spark, rewrite_table, [feed.table for feed in FEEDS])


def summarize_tables(tables: Tables) -> DataFrame:
    """Return the row count and id range per table and month."""
    df = union_all(
        tables.read(table).select(
            F.lit(table.name).alias("table_name"),
            "id",
            *([MONTH] if table.dated_by else []),
        )
        for table in WAREHOUSE_TABLES
    )
    return df.groupBy("table_name", MONTH).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def fact_rows(tables: Tables) -> DataFrame:
    """Union the four fact tables into a common schema: table, month, day, keys and main amount."""
    return union_all(
        tables.read(feed.table).select(
            F.lit(feed.table.name).alias("table_name"),
            MONTH,
            F.to_date(feed.dated_by).alias("day"),
            ADVISOR,
            CLIENT,
            F.col(feed.amount).alias("amount"),
        )
        for feed in FEEDS
    )


def summarize_facts_by_advisor(tables: Tables) -> DataFrame:
    """Return the row count, date range and total amount per fact table, month and advisor."""
    return (
        fact_rows(tables)
        .groupBy("table_name", MONTH, ADVISOR)
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            total("amount").alias("amount"),
        )
    )
