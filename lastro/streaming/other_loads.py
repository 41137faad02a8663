"""Track loads by external jobs that share a warehouse with the workbook stream.

The stream's own loads overwrite ledger rows and cash dates. External ones are persisted separately
so that each file is classified the same way regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.feeds import BALANCES
from lastro.functions.dates import month_start
from lastro.functions.filenames import name_date
from lastro.schema import FILE_NAME, LEDGER, MODIFIED_AT, MONTH, Table
from lastro.sources.warehouse import Transaction

_EXTERNAL_FILES = Table(
    "stream_other_files",
    {"nome_tabela": "string", FILE_NAME: "string", MODIFIED_AT: "timestamp_ntz"},
)
_EXTERNAL_CASH_DATES = Table("stream_other_cash_dates", {BALANCES.dated_by: "date"})


def get_external_cash_dates(change: Transaction, stream_loads: DataFrame) -> DataFrame:
    """Record and return the dates of cash rows loaded by external jobs."""
    stream_dates = stream_loads.filter(F.col("kind") == BALANCES.kind).select(
        name_date(F.col("kind"))
    )
    stored_dates = change.warehouse.balances.select(BALANCES.dated_by).distinct()
    return _persist_seen_rows(
        change, _EXTERNAL_CASH_DATES, stored_dates.subtract(stream_dates)
    )


def mark_outdated(
    change: Transaction, stream_loads: DataFrame, files: DataFrame
) -> DataFrame:
    """Flag files as ``outdated`` if another job loaded a newer, differently named file for the month."""
    ledger = change.warehouse.read(LEDGER).withColumnRenamed(
        "ultima_modificacao", MODIFIED_AT
    )
    external_loads = _persist_seen_rows(
        change,
        _EXTERNAL_FILES,
        ledger.join(stream_loads, [FILE_NAME, MODIFIED_AT], "anti"),
    )
    kind = F.regexp_extract("nome_tabela", "^tb_(.*)", 1)
    loads_by_file = external_loads.groupBy(
        kind.alias("kind"), month_start(name_date(kind)).alias(MONTH), FILE_NAME
    )
    # The two latest file names per month suffice: at least one differs from the incoming file's.
    recency_rank = F.row_number().over(
        Window.partitionBy("kind", MONTH).orderBy(F.desc("time"))
    )
    latest_files = (
        loads_by_file.agg(F.max(MODIFIED_AT).alias("time"))
        .withColumn("place", recency_rank)
        .filter("place <= 2")
    )
    file_list = F.collect_list(F.struct(FILE_NAME, "time")).alias("rivals")
    joined = files.join(
        latest_files.groupBy("kind", MONTH).agg(file_list), ["kind", MONTH], "left"
    )
    is_outdated = F.exists(
        "rivals",
        lambda x: (x[FILE_NAME] != F.col(FILE_NAME)) & (x.time > F.col(MODIFIED_AT)),
    )
    return joined.withColumn("outdated", is_outdated).drop("rivals")


def _persist_seen_rows(
    change: Transaction, table: Table, seen_rows: DataFrame
) -> DataFrame:
    combined = change.warehouse.read(table).union(seen_rows.select(*table.columns))
    change.overwrite(table, combined.distinct())
    return change.written(table)
