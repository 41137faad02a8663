"""Stream raw worksheet rows into a fact table, allowing a delivery to span micro-batches.

Each month partition contains the rows received so far from its latest delivery. A batch appends to
the partition if that delivery is unchanged and overwrites it if another delivery supersedes it.

An order report is assigned to the month of its latest row so far, so new rows can move it to a
later month. The month it leaves falls back to the next most recent delivery or to the originally
stored rows. To support this, order streams persist both the received and the overwritten rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastro.feeds import Feed
from lastro.functions.dates import in_months
from lastro.operators.relational import union_all
from lastro.plans.intake import cleaning
from lastro.plans.intake.cleaning import DELIVERY_KEY
from lastro.plans.intake.deliveries import (
    get_latest_delivery_per_month,
    profile_deliveries,
)
from lastro.plans.loading import setup
from lastro.plans.loading.months import DELIVERY_COLUMNS
from lastro.runtime import create_small_dataframe
from lastro.schema import FILE_NAME, LINE_NUMBER, MODIFIED_AT, MONTH, Table
from lastro.sources.warehouse import Transaction, Warehouse
from lastro.streaming import runner


def start(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream raw rows into the feed's table without reading or updating the ledger."""
    setup.create_tables(warehouse, tables=[feed.table])
    return runner.start(
        warehouse, feed.raw.name, raw, partial(_process_batch, feed), every
    )


def _process_batch(feed: Feed, change: Transaction, raw: DataFrame) -> None:
    warehouse = change.warehouse
    deliveries_table = _batch_deliveries_table(feed)
    if feed.quarantine:
        change.append(feed.quarantine, cleaning.rejected_rows(raw, feed))
    batch_deliveries = change.hold(
        profile_deliveries(raw, feed).select(*deliveries_table.columns)
    )
    change.append(deliveries_table, batch_deliveries)

    previous = _get_latest_deliveries(warehouse.read(deliveries_table))
    current = _get_latest_deliveries(
        warehouse.read(deliveries_table).union(batch_deliveries)
    )
    if not current:
        return
    append_months = {
        m
        for m in previous.keys() & current.keys()
        if _delivery_key(previous[m]) == _delivery_key(current[m])
    }
    overwrite_months = current.keys() - append_months
    restore_months = previous.keys() - current.keys()
    delivery_rows = [
        (*_delivery_key(delivery), month) for month, delivery in current.items()
    ]
    latest_deliveries = F.broadcast(
        create_small_dataframe(
            warehouse.spark, delivery_rows, {**DELIVERY_COLUMNS, MONTH: "date"}
        )
    )

    max_id = warehouse.max_id(feed.table)
    if feed.holds_orders:
        new_rows = _save_received_and_displaced_rows(
            change, feed, raw, batch_deliveries, current.keys() - previous.keys()
        )
        received_rows = union_all(
            [warehouse.read(_received_rows_table(feed)), new_rows]
        )
        restored_rows = [
            warehouse.read(_displaced_rows_table(feed)).filter(
                in_months(restore_months)
            )
        ]
        max_id = max(max_id, warehouse.max_id(_displaced_rows_table(feed)))
    else:
        new_rows = received_rows = cleaning.filter_to_delivery_month(
            raw, feed, latest_deliveries
        )
        restored_rows = []
    id_offset = max_id + 1 - min(delivery.first_line for delivery in current.values())

    def build_fact_rows(df: DataFrame, months: set[date]) -> DataFrame:
        matched = df.filter(in_months(months)).join(
            latest_deliveries, [*DELIVERY_KEY, MONTH], "semi"
        )
        return matched.withColumn("id", F.col(LINE_NUMBER) + id_offset)

    if overwrite_months or restore_months:
        replacement_rows = union_all(
            [build_fact_rows(received_rows, overwrite_months), *restored_rows]
        )
        change.replace_partitions(
            feed.table, replacement_rows, overwrite_months | restore_months
        )
    if append_months:
        change.append(feed.table, build_fact_rows(new_rows, append_months))


def _save_received_and_displaced_rows(
    change: Transaction,
    feed: Feed,
    raw: DataFrame,
    batch_deliveries: DataFrame,
    new_months: set[date],
) -> DataFrame:
    """Save and return a batch's typed orders, backing up the existing rows they overwrite."""
    if new_months:
        existing = change.warehouse.read(feed.table).filter(in_months(new_months))
        change.replace_partitions(_displaced_rows_table(feed), existing, new_months)
    # A delivery's month never decreases, so rows dated before its month in this batch can be dropped.
    change.append(
        _received_rows_table(feed),
        cleaning.filter_to_delivery_month(
            raw, feed, batch_deliveries.select(*DELIVERY_KEY, MONTH)
        ),
    )
    return change.written(_received_rows_table(feed))


def _get_latest_deliveries(delivery_history: DataFrame) -> dict[date, Row]:
    """Return the latest delivery for each month."""
    deliveries = delivery_history.groupBy(*DELIVERY_KEY).agg(
        F.max(MONTH).alias(MONTH), F.min("first_line").alias("first_line")
    )
    return {
        row[MONTH]: row for row in get_latest_delivery_per_month(deliveries).collect()
    }


def _delivery_key(delivery: Row) -> tuple:
    return delivery[FILE_NAME], delivery[MODIFIED_AT]


def _batch_deliveries_table(feed: Feed) -> Table:
    """Return the table that records each batch's deliveries and their month within that batch."""
    columns = {**DELIVERY_COLUMNS, MONTH: "date", "first_line": "bigint"}
    return Table(f"stream_deliveries_{feed.kind}", columns)


def _received_rows_table(feed: Feed) -> Table:
    feed_columns = {column: feed.table.columns[column] for column in feed.columns}
    columns = {LINE_NUMBER: "bigint", **DELIVERY_COLUMNS, **feed_columns}
    return replace(
        feed.table, name=f"stream_received_{feed.kind}", columns=columns, sorted_by=()
    )


def _displaced_rows_table(feed: Feed) -> Table:
    return replace(feed.table, name=f"stream_displaced_{feed.kind}")
