"""Batch jobs over a full workbook archive, where no file supersedes another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.feeds import FEEDS, ORDER_FEEDS, Feed
from lastro.functions.filenames import name_date
from lastro.plans.intake.cleaning import clean
from lastro.plans.intake.files import NAME_DATE, report_files
from lastro.runtime import materialize
from lastro.schema import FILE_NAME, LINE_NUMBER, MODIFIED_AT
from lastro.sources import workbooks
from lastro.sources.staging import publish_tables
from lastro.sources.workbooks import NUMBER_CELLS

SKIPPED_FILES = "skipped_files"


def extract_sheet_cells(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, plus a placeholder row per unreadable file."""
    rows = workbooks.read_cells(report_files(files)).filter(
        "unreadable OR sheet_row > 1"
    )
    cells = F.inline_outer(F.arrays_zip("columns", "headers", "texts", NUMBER_CELLS))
    text = F.col("text")
    is_number = F.col("is_number")
    return rows.select(
        FILE_NAME,
        "sheet_row",
        "unreadable",
        cells.alias("sheet_column", "header", "text", "is_number"),
    ).select(
        FILE_NAME,
        F.when(~F.col("unreadable"), F.col("sheet_row")).alias("sheet_row"),
        "sheet_column",
        "header",
        F.when(~is_number, text).alias("text_value"),
        F.when(is_number, text.try_cast("double")).alias("number_value"),
        "unreadable",
    )


def find_header_issues(files: DataFrame) -> DataFrame:
    """Validate each file's headers against its feed's schema.

    Return one row per file and ``absent``, ``repeated`` or ``unknown`` header.
    """
    expected_headers = _lookup_by_kind(
        {feed: [field.header for field in feed.fields] for feed in FEEDS}
    )
    header = F.col("header")
    occurrences = F.size(F.filter("headers", lambda h: h == header))
    issue_type = (
        F.when(~F.array_contains("expected", header), "unknown")
        .when(occurrences == 0, "absent")
        .when(occurrences > 1, "repeated")
    )
    first_column = F.get("columns", F.array_position("headers", header).cast("int") - 1)
    return (
        workbooks.read_headers(report_files(files))
        .filter(~F.col("unreadable"))
        .withColumn("expected", expected_headers)
        .withColumn("header", F.explode(F.array_union("expected", "headers")))
        .select(
            FILE_NAME,
            header,
            issue_type.alias("problem"),
            occurrences.alias("occurrences"),
            first_column.alias("first_column"),
            (header.eqNullSafe(_required_header()) & (occurrences == 0)).alias(
                "blocks_load"
            ),
        )
        .filter(F.isnotnull("problem"))
    )


def ingest(
    files: DataFrame, feeds: Sequence[Feed], output: str
) -> dict[str, DataFrame]:
    """Publish one typed table per feed, named after its kind, plus a ``skipped_files`` table.

    Each workbook is parsed once. Order rows without a valid date, including footers, are dropped.
    """
    feed_files = report_files(files).filter(
        F.col("kind").isin([feed.kind for feed in feeds])
    )
    fields = materialize(workbooks.read_fields(feed_files))
    tables = {feed.kind: _parse_feed_rows(fields, feed) for feed in feeds}

    missing_date_header = ~F.array_contains("headers", _required_header())
    reason = F.when(F.col("unreadable"), "unreadable").when(
        missing_date_header, "no_date_header"
    )
    skipped = workbooks.select_file_metadata(fields).select(
        FILE_NAME, MODIFIED_AT, "kind", reason.alias("reason")
    )
    return publish_tables(
        output, {**tables, SKIPPED_FILES: skipped.filter(F.isnotnull("reason"))}
    )


def _parse_feed_rows(fields: DataFrame, feed: Feed) -> DataFrame:
    typed_df = clean(workbooks.to_raw_rows(fields, feed), feed).select(
        FILE_NAME,
        F.col(LINE_NUMBER).cast("int").alias("sheet_row"),
        name_date(F.lit(feed.kind)).alias(NAME_DATE),
        *feed.columns,
    )
    return (
        typed_df.filter(F.isnotnull(feed.dated_by)) if feed.holds_orders else typed_df
    )


def _required_header() -> Column:
    """Return the header required to load the row's report kind, or null if there is none."""
    return _lookup_by_kind({feed: feed.date_header for feed in ORDER_FEEDS})


def _lookup_by_kind(values: dict[Feed, object]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == f.kind, F.lit(v)) for f, v in values.items())
    )
