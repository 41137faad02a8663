"""Backfill deliveries as if the loader had run once for each, in arrival order.

Each load decision depends on the ledger and balance dates left by earlier runs. That state is only
a few values per delivery and day, so a single scan profiles all deliveries, and the decisions are
made from the profiles alone. Each month is then written once, from its last loaded delivery.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lastro.feeds import BALANCES, FEEDS, Feed
from lastro.functions.filenames import name_date
from lastro.operators.relational import union_all
from lastro.plans.intake import cleaning
from lastro.plans.intake.cleaning import DELIVERY_KEY
from lastro.plans.intake.deliveries import profile_deliveries
from lastro.plans.intake.files import NAME_DATE, TOLERANCE_MICROS, get_ledger_timestamps
from lastro.plans.loading import setup
from lastro.plans.loading.ledger import record_files
from lastro.plans.loading.loader import (
    FAILED,
    LOAD_LOG,
    LOADED,
    SKIPPED,
    Outcome,
    outcome_frame,
)
from lastro.plans.loading.lookups import register_values
from lastro.plans.loading.months import Delivery, replace_months
from lastro.runtime import (
    materialize,
    run_concurrently,
    create_small_dataframe,
    utc_now,
)
from lastro.schema import FILE_NAME, LEDGER, LINE_NUMBER, MODIFIED_AT, MONTH
from lastro.sources.tables import Tables
from lastro.sources.warehouse import Transaction, Warehouse

RUNS_PER_CHANGE = 2000

_TOLERANCE = timedelta(microseconds=TOLERANCE_MICROS)
_FEEDS = {feed.kind: feed for feed in FEEDS}


def load_in_order(warehouse: Warehouse, source: Tables) -> Counter[str]:
    """Process every delivery not yet in the load log and return the counts by status."""
    profiles = union_all(
        profile_deliveries(source.read(feed.raw), feed).withColumn(
            "kind", F.lit(feed.kind)
        )
        for feed in FEEDS
    )
    profiles = materialize(profiles.withColumn(NAME_DATE, name_date(F.col("kind"))))
    status_counts = Counter()
    while True:
        with warehouse.change() as txn:
            pending = profiles.join(
                warehouse.read(LOAD_LOG), ["kind", *DELIVERY_KEY], "anti"
            )
            batch = pending.orderBy(MODIFIED_AT, FILE_NAME, "kind").take(
                RUNS_PER_CHANGE
            )
            if batch:
                status_counts.update(
                    outcome.status for outcome in _replay_deliveries(txn, source, batch)
                )
        if len(batch) < RUNS_PER_CHANGE:
            return status_counts


def read_numbered_runs(warehouse: Warehouse) -> DataFrame:
    """Return the load log rows written by ``load_in_order``, one per delivery."""
    count_cols = "rows_deleted", "rows_inserted", "rows_dropped", "rows_after"
    log = warehouse.read(LOAD_LOG).filter(F.isnotnull("run_number"))
    return log.select(
        "kind", *DELIVERY_KEY, "run_number", "status", "reason", MONTH, *count_cols
    )


class _WarehouseState:
    """Driver-side copy of the warehouse state a loader would see, updated after each run."""

    def __init__(self, warehouse: Warehouse, file_names: Sequence[str]):
        ledger = get_ledger_timestamps(
            warehouse.read(LEDGER).filter(F.col(FILE_NAME).isin(*file_names))
        )
        self._recorded: dict[str, datetime] = dict(ledger.collect())
        self._cash_dates: dict[date, set[date]] = {}
        self.sizes = {feed.table.name: Counter() for feed in FEEDS}
        daily_counts = (
            setup.fact_rows(warehouse).groupBy("table_name", MONTH, "day").count()
        )
        for table, month, day, count in daily_counts.collect():
            self.sizes[table][month] += count
            if table == BALANCES.table.name and day:
                self._cash_dates.setdefault(month, set()).add(day)

    def enter(self, feed: Feed, delivery: Delivery, file_date: date | None) -> Outcome:
        month = delivery.month
        ledger_mtime = self._recorded.get(delivery.name)
        if ledger_mtime and abs(delivery.modified - ledger_mtime) <= _TOLERANCE:
            return Outcome(feed, SKIPPED, delivery, "unchanged")
        if (
            not ledger_mtime
            and feed is BALANCES
            and file_date in self._cash_dates.get(month, ())
        ):
            return Outcome(feed, SKIPPED, delivery, "date_loaded")
        if month is None:
            return Outcome(feed, FAILED, delivery, "no_date")
        row_counts = self.sizes[feed.table.name]
        rows_deleted, row_counts[month] = row_counts[month], delivery.rows_inserted
        self._recorded[delivery.name] = delivery.modified
        if feed is BALANCES:
            self._cash_dates[month] = {file_date}
        return Outcome(
            feed, LOADED, delivery, "changed" if ledger_mtime else "new", rows_deleted
        )


def _replay_deliveries(
    txn: Transaction, source: Tables, profiles: Sequence[Row]
) -> list[Outcome]:
    warehouse, run_time = txn.warehouse, utc_now()
    state = _WarehouseState(warehouse, [profile[FILE_NAME] for profile in profiles])
    last_run = warehouse.read(LOAD_LOG).agg(F.max("run_number")).first()[0] or 0
    outcomes, log_rows = [], []
    for run_number, profile in enumerate(profiles, last_run + 1):
        feed = _FEEDS[profile.kind]
        line_range = (profile.first_line, profile.last_line)
        stats = profile[MONTH], profile.rows_read, profile.rows_inserted, *line_range
        delivery = Delivery(profile[FILE_NAME], profile[MODIFIED_AT], *stats)
        outcome = state.enter(feed, delivery, profile[NAME_DATE])
        outcomes.append(outcome)
        log_rows.append(
            (
                *outcome.as_row(),
                run_time,
                run_number,
                state.sizes[feed.table.name].total(),
            )
        )
    txn.append(
        LOAD_LOG,
        create_small_dataframe(warehouse.spark, log_rows, LOAD_LOG.columns).coalesce(1),
    )
    if loaded := [outcome for outcome in outcomes if outcome.status == LOADED]:
        _write(txn, source, loaded, run_time)
    return outcomes


def _write(
    txn: Transaction, source: Tables, loaded: Sequence[Outcome], run_time: datetime
) -> None:
    spark = txn.warehouse.spark
    files = outcome_frame(spark, loaded).select("kind", *DELIVERY_KEY, MONTH)
    steps = [partial(record_files, txn, files, run_time)]
    rows_by_lookup = {}
    for feed in FEEDS:
        if deliveries := [
            outcome.delivery for outcome in loaded if outcome.feed is feed
        ]:
            raw = source.read(feed.raw)
            feed_files = F.broadcast(files.filter(F.col("kind") == feed.kind))
            steps.append(partial(replace_months, txn, feed, raw, deliveries))
            if feed.registers:
                rows_by_feed = rows_by_lookup.setdefault(feed.registers.lookup, {})
                rows_by_feed[feed] = cleaning.filter_to_delivery_month(
                    raw, feed, feed_files
                )
    for rows_by_feed in rows_by_lookup.values():
        steps.append(
            partial(
                register_values,
                txn,
                rows_by_feed,
                LINE_NUMBER,
                [MODIFIED_AT, FILE_NAME],
            )
        )
    run_concurrently(spark, *steps)
