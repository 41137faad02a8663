"""Entry points for backups and exports. They write to a scratch folder if ``output`` is omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.feeds import BALANCES, FEEDS, RF_ORDERS, WAREHOUSE_TABLES
from lastro.functions.amounts import or_zero
from lastro.operators.relational import union_all
from lastro.plans.backup import large_numbers
from lastro.runtime import map_concurrently, create_scratch_folder
from lastro.schema import TOTAL_TYPE, Table
from lastro.sources.tables import Tables
from lastro.sources.warehouse import Warehouse


def detect_large_number_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each text column holds numbers that would lose precision in a spreadsheet."""
    tables = Tables(spark, folder)
    return union_all(
        large_numbers.profile_large_number_columns(tables.read(table), table)
        for table in WAREHOUSE_TABLES
    )
