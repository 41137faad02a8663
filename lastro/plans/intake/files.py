"""Report file discovery and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.feeds import BALANCES
from lastro.functions.dates import microseconds_between
from lastro.functions.filenames import name_date, report_kind
from lastro.operators.relational import get_latest_per_key
from lastro.schema import FILE_NAME, MODIFIED_AT

NAME_DATE = "data_dados"

# Modification time precision varies by file system, so ignore differences of up to one second.
TOLERANCE_MICROS = 1_000_000


def report_files(files: DataFrame) -> DataFrame:
    """Filter to report files by name, adding the ``kind`` and date parsed from the file name."""
    reports = files.withColumn("kind", report_kind()).filter(F.isnotnull("kind"))
    return reports.withColumn(NAME_DATE, name_date(F.col("kind")))


def list_report_files(files: DataFrame) -> DataFrame:
    """List report files with their target table, date and size, flagging the latest per kind."""
    reports = report_files(files)
    latest_per_kind = get_latest_per_key(
        reports, ["kind"], [MODIFIED_AT, FILE_NAME]
    ).withColumn("mark", F.lit(True))
    size = (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else F.octet_length("conteudo")
    )
    return reports.join(
        F.broadcast(latest_per_kind), ["kind", MODIFIED_AT, FILE_NAME], "left"
    ).select(
        FILE_NAME,
        "kind",
        F.concat(F.lit("tb_"), "kind").alias("nome_tabela"),
        NAME_DATE,
        MODIFIED_AT,
        size.cast("bigint").alias("size_bytes"),
        F.isnotnull("mark").alias("is_newest"),
    )


def get_ledger_timestamps(ledger: DataFrame) -> DataFrame:
    """Return each file name with the modification time of its first ledger row as ``recorded``."""
    return ledger.groupBy(FILE_NAME).agg(
        F.min_by("ultima_modificacao", "id").alias("recorded")
    )


def compare_with_ledger(
    reports: DataFrame, ledger: DataFrame, balances: DataFrame | None = None
) -> DataFrame:
    """Compare reports with the ledger, adding ``drift_micros``, ``status`` and ``should_process``.

    A file in the ledger is ``changed`` or ``unchanged`` relative to its first ledger row. Any other
    file is ``new``, or ``date_loaded`` if it is a cash report for a date already in ``balances``.
    """
    comparison = reports.join(get_ledger_timestamps(ledger), FILE_NAME, "left")
    is_date_loaded = F.lit(False)
    if balances is not None:
        loaded_dates = balances.select(
            F.col(BALANCES.dated_by).alias("stored_date")
        ).distinct()
        join_condition = F.col(NAME_DATE) == F.col("stored_date")
        comparison = comparison.join(F.broadcast(loaded_dates), join_condition, "left")
        is_date_loaded = (F.col("kind") == BALANCES.kind) & F.isnotnull("stored_date")

    drift = microseconds_between(F.col("recorded"), F.col(MODIFIED_AT))
    status = (
        F.when(F.abs(drift) > TOLERANCE_MICROS, "changed")
        .when(drift.isNotNull(), "unchanged")
        .when(is_date_loaded, "date_loaded")
        .otherwise("new")
    )
    return comparison.select(
        *reports.columns,
        drift.alias("drift_micros"),
        status.alias("status"),
        status.isin("new", "changed").alias("should_process"),
    )
