"""Profile deliveries and preview the changes that loading them would make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro import settings
from lastro.feeds import POSITIONS, RV_ORDERS, Feed, CellFormat
from lastro.functions import cells
from lastro.functions.amounts import or_zero, total
from lastro.functions.dates import month_start
from lastro.operators.relational import get_latest_per_key, union_all
from lastro.plans.intake import cleaning
from lastro.plans.intake.cleaning import DELIVERY_KEY
from lastro.schema import (
    CLIENT,
    CUSTODY,
    FILE_NAME,
    INFLOW,
    LINE_NUMBER,
    MODIFIED_AT,
    MONTH,
)

_ORDER_MATCH_COLUMNS = ["data_ordem", CLIENT, "ticker", "lado", "quantidade", "volume"]


def profile_deliveries(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each delivery's month, line range and row counts by load outcome.

    Rows are pre-aggregated by their own month, so a single scan is enough even though an order
    report's month is known only after all its rows are read.
    """
    is_footer = cells.is_footer(feed.dated_by) if feed.holds_orders else F.lit(False)
    monthly_stats = (
        cleaning.clean(raw.withColumn("footer", is_footer), feed)
        .groupBy(*DELIVERY_KEY, "footer", month_start(feed.dated_by).alias("row_month"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(feed.amount).alias("amount"),
            F.min(LINE_NUMBER).alias("first"),
            F.max(LINE_NUMBER).alias("last"),
        )
    )
    if feed.holds_orders:
        delivery_month = F.max("row_month").over(Window.partitionBy(*DELIVERY_KEY))
    else:
        delivery_month = cleaning.month_from_file_name(feed)

    def count_rows_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("rows"))))

    has_date = F.isnotnull("row_month")
    month_matches = F.equal_null("row_month", MONTH)
    return (
        monthly_stats.withColumn(MONTH, delivery_month)
        .groupBy(*DELIVERY_KEY, MONTH)
        .agg(
            F.sum("rows").alias("rows_read"),
            count_rows_where(F.col("footer")).alias("rows_footer"),
            count_rows_where(~F.col("footer") & ~has_date).alias("rows_undated"),
            count_rows_where(has_date & ~month_matches).alias("rows_other_month"),
            count_rows_where(has_date & month_matches).alias("rows_inserted"),
            total(F.when(has_date & month_matches, F.col("amount"))).alias(
                "amount_inserted"
            ),
            F.min("first").alias("first_line"),
            F.max("last").alias("last_line"),
        )
    )


def get_latest_delivery_per_month(deliveries: DataFrame) -> DataFrame:
    """Return each month's most recently modified delivery, breaking ties by greatest file name."""
    detail_columns = [column for column in deliveries.columns if column != MONTH]
    return get_latest_per_key(
        deliveries.filter(F.isnotnull(MONTH)),
        [MONTH],
        [MODIFIED_AT, FILE_NAME],
        detail_columns,
    )


def load_summary(raw: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows each delivery would drop, insert and delete if loaded on its own."""
    stored_counts = stored.groupBy(MONTH).agg(F.count("*").alias("rows_deleted"))
    profile = profile_deliveries(raw, feed).drop(
        "amount_inserted", "first_line", "last_line"
    )
    return profile.join(_one_row_per_month(stored_counts), MONTH, "left").select(
        F.lit(feed.kind).alias("kind"),
        *profile.columns,
        or_zero("rows_deleted").alias("rows_deleted"),
    )


def cell_quality(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count valid, missing and invalid cells per delivery and column, with the first invalid value.

    Only missing and invalid cells are kept after the explode, plus one sentinel entry per input
    row to provide the total row count.
    """
    epoch = settings.get_serial_date_epoch(raw.sparkSession)
    null_string = F.lit(None).cast("string")
    entries = [F.struct(null_string.alias("invalid_text"))]
    for field in feed.fields:
        entry = F.when(cells.is_missing(field.column), entries[0])
        if field.notation not in (CellFormat.TEXT, CellFormat.ADVISOR):
            invalid = F.isnull(cleaning.parse_cell(field, epoch))
            entry = entry.when(
                invalid, F.expr(f"struct({field.column} AS invalid_text)")
            )
        entries.append(entry)

    invalid_text = F.col("entry.invalid_text")
    stats_struct = F.struct(
        F.count_if(invalid_text.isNull()).alias("blank"),
        F.count(invalid_text).alias("invalid"),
        F.min_by(
            invalid_text, F.when(invalid_text.isNotNull(), F.col(LINE_NUMBER))
        ).alias("first_invalid"),
    )
    delivery_stats = (
        raw.select(
            *DELIVERY_KEY,
            LINE_NUMBER,
            F.posexplode(F.array(*entries)).alias("slot", "entry"),
        )
        .filter(F.isnotnull("entry"))
        .groupBy(*DELIVERY_KEY, "slot")
        .agg(stats_struct.alias("tally"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "tally"))).alias(
                "by_slot"
            )
        )
    )
    column_names = F.lit([field.column for field in feed.fields])
    column_stats = F.try_element_at("by_slot", F.col("index") + 1)
    missing = or_zero(column_stats["blank"])
    invalid = or_zero(column_stats["invalid"])
    return delivery_stats.select(
        "*", F.posexplode(column_names).alias("index", "column_name")
    ).select(
        F.lit(feed.kind).alias("kind"),
        *DELIVERY_KEY,
        "column_name",
        (F.col("by_slot")[0]["blank"] - missing - invalid).alias("valid_cells"),
        missing.alias("missing_cells"),
        invalid.alias("invalid_cells"),
        column_stats["first_invalid"].alias("first_invalid"),
    )


def position_restatement(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the clients each stored month's latest position report would add, remove or change."""
    latest = get_latest_delivery_per_month(
        cleaning.infer_delivery_months(raw, POSITIONS)
    )
    latest = latest.join(
        _one_row_per_month(stored.select(MONTH).distinct()), MONTH, "semi"
    )
    side_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    agg_exprs = [
        F.count_if(condition).alias(f"{side}_rows")
        for side, condition in side_filters.items()
    ]
    for label, amount_column in {"net": CUSTODY, "captacao": INFLOW}.items():
        for side, condition in side_filters.items():
            agg_exprs.append(
                total(F.when(condition, F.col(amount_column))).alias(f"{side}_{label}")
            )
    comparison = (
        _union_stored_and_incoming(raw, stored, POSITIONS, latest)
        .groupBy(MONTH, CLIENT)
        .agg(*agg_exprs)
    )

    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    has_changed = (
        "old_rows != new_rows OR old_net != new_net OR old_captacao != new_captacao"
    )
    return comparison.filter(has_changed).select(
        MONTH, CLIENT, change_type.alias("change"), *comparison.columns[2:]
    )


def order_restatement(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the variable-income orders that each month's latest report would add or cancel.

    Orders have no unique key, so the stored and incoming counts of identical orders are compared.
    """
    latest = get_latest_delivery_per_month(
        cleaning.infer_delivery_months(raw, RV_ORDERS)
    )
    return (
        _union_stored_and_incoming(raw, stored, RV_ORDERS, latest)
        .groupBy(*_ORDER_MATCH_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .filter(F.col("old_rows") != F.col("new_rows"))
    )


def _union_stored_and_incoming(
    raw: DataFrame, stored: DataFrame, feed: Feed, latest: DataFrame
) -> DataFrame:
    """Union the stored and incoming rows for the months in ``latest``, flagged by ``is_new``."""
    latest = _one_row_per_month(
        raw.sparkSession.createDataFrame(latest.toArrow(), latest.schema)
    )
    existing_df = stored.join(latest, MONTH, "semi").withColumn("is_new", F.lit(False))
    incoming_df = cleaning.filter_to_delivery_month(raw, feed, latest).withColumn(
        "is_new", F.lit(True)
    )
    return union_all([existing_df, incoming_df])


def _one_row_per_month(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with one row per month, which stays small regardless of table size."""
    return F.broadcast(df)
