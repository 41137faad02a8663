"""Parse raw worksheet rows into typed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import settings
from lastro.feeds import Feed, Field, CellFormat
from lastro.functions import cells
from lastro.functions.dates import month_start
from lastro.functions.filenames import name_date
from lastro.runtime import materialize
from lastro.schema import FILE_NAME, LINE_NUMBER, MODIFIED_AT, MONTH
from lastro.sources.workbooks import NUMBER_CELLS

DELIVERY_KEY = [FILE_NAME, MODIFIED_AT]


def parse_cell(field: Field, day_zero: date) -> Column:
    """Parse a field's text cell, returning null if it is missing or invalid."""
    match field.notation:
        case CellFormat.TEXT:
            return cells.text(field.column)
        case CellFormat.ADVISOR:
            return cells.advisor(field.column)
        case CellFormat.WHOLE:
            return cells.whole(field.column)
        case CellFormat.AMOUNT | CellFormat.PRICE:
            return cells.number(field.column, field.notation.sql_type)
        case CellFormat.REAIS:
            return cells.reais(field.column)
        case CellFormat.PERCENT:
            return cells.percent(field.column)
        case CellFormat.DATE:
            return cells.timestamp(field.column, day_zero).cast("date")
        case CellFormat.TIMESTAMP:
            return cells.timestamp(field.column, day_zero)


def clean(raw: DataFrame, feed: Feed, day_zero: date | None = None) -> DataFrame:
    """Parse a feed's raw columns in a single projection, preserving all rows and other columns.

    A feed without a date column takes its date from the file name. ``day_zero`` is the epoch for
    serial dates and defaults to the session setting.
    """
    day_zero = day_zero or settings.get_serial_date_epoch(raw.sparkSession)
    has_cell_types = NUMBER_CELLS in raw.columns
    typed_columns = {}
    for index, field in enumerate(feed.fields):
        value = parse_cell(field, day_zero)
        if has_cell_types and field.notation in (CellFormat.REAIS, CellFormat.PERCENT):
            numeric_value = cells.number(field.column, field.notation.sql_type)
            value = F.when(F.get(NUMBER_CELLS, index), numeric_value).otherwise(value)
        typed_columns[field.column] = value
    if feed.date_header is None:
        typed_columns[feed.dated_by] = name_date(F.lit(feed.kind))
    return raw.withColumns(typed_columns).drop(NUMBER_CELLS)


def infer_delivery_months(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each delivery with its reporting month, which is null if it cannot be inferred."""
    if feed.holds_orders:
        latest_month = month_start(F.max(feed.dated_by))
        return clean(raw, feed).groupBy(*DELIVERY_KEY).agg(latest_month.alias(MONTH))
    return (
        raw.select(*DELIVERY_KEY)
        .distinct()
        .withColumn(MONTH, month_from_file_name(feed))
    )


def month_from_file_name(feed: Feed) -> Column:
    """Return the date in a row's file name, truncated to the month."""
    return month_start(name_date(F.lit(feed.kind)))


def filter_to_delivery_month(
    raw: DataFrame, feed: Feed, delivery_months: DataFrame
) -> DataFrame:
    """Parse the given deliveries and keep the rows dated in their delivery's month."""
    typed_df = clean(raw.join(delivery_months, DELIVERY_KEY), feed)
    return typed_df.filter(month_start(feed.dated_by) == F.col(MONTH))


def latest_month_orders(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed orders from each delivery's latest order month.

    Order reports partially overlap earlier months. Footers are dropped with the undated rows.
    """
    return filter_to_delivery_month(
        raw, feed, materialize(infer_delivery_months(raw, feed))
    )


def rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return raw snapshot rows that cannot load into their file name's month, with a ``reason``."""
    row_month = month_start(
        cells.timestamp(feed.dated_by, settings.get_serial_date_epoch(raw.sparkSession))
    )
    months = F.struct(
        row_month.alias("row_month"), month_from_file_name(feed).alias("file_month")
    )
    # Use a generator so each date is parsed once; plain columns would be inlined into every use.
    with_months_df = raw.select("*", F.inline(F.array(months)))
    reason = (
        F.when(F.isnull("file_month"), "no_name_date")
        .when(F.isnull("row_month"), "undated")
        .when(F.col("row_month") != F.col("file_month"), "other_month")
    )
    return with_months_df.select(*feed.raw.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def select_with_lineage(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the source line number and file name, followed by the feed's typed columns."""
    return typed_df.select(LINE_NUMBER, FILE_NAME, *feed.columns)
