"""Stream workbooks into the fact tables, handling out-of-order arrivals."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastro.feeds import FEEDS, Feed
from lastro.functions.amounts import or_zero
from lastro.functions.dates import timestamp_ntz_literal
from lastro.operators.partitioning import estimate_partition_count
from lastro.operators.relational import get_latest_per_key, union_all
from lastro.plans.intake.cleaning import DELIVERY_KEY, month_from_file_name
from lastro.plans.intake.deliveries import profile_deliveries
from lastro.plans.intake.files import compare_with_ledger, report_files
from lastro.plans.loading import setup
from lastro.plans.loading.months import (
    DELIVERY_COLUMNS,
    Delivery,
    record_loads,
    replace_months,
)
from lastro.runtime import map_concurrently, utc_now
from lastro.schema import FILE_NAME, LEDGER, MODIFIED_AT, MONTH, TOTAL_TYPE, Table
from lastro.sources import workbooks
from lastro.sources.landing import read_landing_folder, watch_landing_folder
from lastro.sources.warehouse import Transaction, Warehouse
from lastro.streaming import other_loads, runner

logger = logging.getLogger(__name__)

# One row per processed file version. The reason column is set if it was ineligible for loading.
ARRIVALS = Table(
    "arrived_files",
    {
        **DELIVERY_COLUMNS,
        "kind": "string",
        MONTH: "date",
        "reason": "string",
        "loaded": "boolean",
        "rows_inserted": "bigint",
        "amount_inserted": TOTAL_TYPE,
        "run_time": "timestamp_ntz",
    },
)

_FAILURE_REASONS = ("unreadable", "no_month")
_RESCAN_INTERVAL_SECONDS = 60
_MAX_FILES_PER_RESCAN = 500


def start(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    heed_ledger: bool = True,
) -> StreamingQuery:
    """Start a streaming query that loads the latest workbook for each fact table and month.

    With ``heed_ledger``, skip the same files as a batch load and never overwrite a newer file
    loaded by another job.
    """
    setup.create_tables(warehouse)
    process_batch = partial(_process_batch, heed_ledger=heed_ledger)
    return runner.start(
        warehouse, "report_files", report_files(files), process_batch, every
    )


def watch(warehouse: Warehouse, landing_path: str, every: str | None = None) -> None:
    """Stream from a landing folder, rescanning for empty and modified files the stream misses."""
    query = start(warehouse, watch_landing_folder(warehouse.spark, landing_path), every)
    try:
        while not query.awaitTermination(_RESCAN_INTERVAL_SECONDS):
            _process_pending_files(warehouse, landing_path)
    finally:
        query.stop()
    while _process_pending_files(warehouse, landing_path) == _MAX_FILES_PER_RESCAN:
        pass


def file_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the status, row count and total amount for the last processed version of each file.

    The status is ``skipped``, ``failed``, ``outdated``, ``current`` or ``superseded``.
    """
    arrivals = warehouse.read(ARRIVALS)
    reason = F.col("reason")
    latest = get_latest_per_key(
        arrivals,
        [FILE_NAME],
        ["run_time", MODIFIED_AT],
        arrivals.drop(FILE_NAME).columns,
    )
    current_files = F.broadcast(
        _get_last_loaded_files(arrivals).withColumn("mark", F.lit(True))
    )
    status = (
        F.when(reason.isin(*_FAILURE_REASONS), "failed")
        .when(reason == "outdated", reason)
        .when(reason.isNotNull(), "skipped")
        .when(F.col("mark"), "current")
    )
    return latest.join(current_files, ["kind", MONTH, *DELIVERY_KEY], "left").select(
        FILE_NAME,
        "kind",
        MONTH,
        status.otherwise("superseded").alias("status"),
        or_zero("rows_inserted").alias("row_count"),
        or_zero("amount_inserted").alias("amount"),
    )


def _process_pending_files(warehouse: Warehouse, landing_path: str) -> int:
    """Process the next batch of unprocessed file versions and return the file count."""
    with warehouse.change() as change:
        landing_files = report_files(
            read_landing_folder(warehouse.spark, landing_path)
        ).select(*DELIVERY_KEY)
        pending = landing_files.join(warehouse.read(ARRIVALS), DELIVERY_KEY, "anti")
        if file_names := [
            row[FILE_NAME] for row in pending.take(_MAX_FILES_PER_RESCAN)
        ]:
            files = report_files(
                read_landing_folder(warehouse.spark, landing_path, file_names)
            )
            _process_batch(change, files, heed_ledger=True)
    return len(file_names)


def _process_batch(change: Transaction, files: DataFrame, heed_ledger: bool) -> None:
    prior_arrivals = change.warehouse.read(ARRIVALS)
    stream_loads = prior_arrivals.filter("loaded")
    pending = files.drop("conteudo").join(prior_arrivals, DELIVERY_KEY, "anti")
    skipped = []
    if heed_ledger:
        external_cash_dates = other_loads.get_external_cash_dates(change, stream_loads)
        ledger_statuses = change.hold(
            compare_with_ledger(
                pending, change.warehouse.read(LEDGER), external_cash_dates
            )
        )
        pending = ledger_statuses.filter("should_process")
        files_to_skip = ledger_statuses.filter("NOT should_process")
        skipped.append(
            files_to_skip.select(*DELIVERY_KEY, "kind", F.col("status").alias("reason"))
        )

    files_to_parse = files.join(pending, DELIVERY_KEY, "semi")
    fields = change.hold(
        workbooks.read_fields(files_to_parse, estimate_partition_count(files))
    )
    new_arrivals = union_all(_summarize_files(fields, feed) for feed in FEEDS)
    if heed_ledger:
        new_arrivals = other_loads.mark_outdated(change, stream_loads, new_arrivals)
        new_arrivals = new_arrivals.withColumn(
            "reason", F.expr("IF(outdated, 'outdated', reason)")
        )
    new_arrivals = change.hold(union_all([new_arrivals, *skipped]))
    if failed_count := new_arrivals.filter(
        F.col("reason").isin(*_FAILURE_REASONS)
    ).count():
        logger.warning(
            "%d files cannot be loaded; %s lists them", failed_count, ARRIVALS.name
        )
    _load_latest_files(change, fields, new_arrivals)


def _load_latest_files(
    change: Transaction, fields: DataFrame, new_arrivals: DataFrame
) -> None:
    warehouse, run_time = change.warehouse, utc_now()
    prior_arrivals = warehouse.read(ARRIVALS)
    # A month's current file is superseded by any new version of itself, regardless of timestamp.
    eligible = new_arrivals.filter(F.isnull("reason")).withColumn("loaded", F.lit(True))
    candidates = union_all(
        [
            _get_last_loaded_files(prior_arrivals).join(
                eligible, [FILE_NAME, MONTH], "anti"
            ),
            eligible,
        ]
    )
    value_columns = ["loaded", "rows_read", "rows_inserted", "first_line", "last_line"]
    latest_files = get_latest_per_key(
        candidates, ["kind", MONTH], [MODIFIED_AT, FILE_NAME], value_columns
    )
    latest_files = change.hold(latest_files.filter("loaded"))
    audit_rows = new_arrivals.join(
        latest_files.select(*DELIVERY_KEY, "loaded"), DELIVERY_KEY, "left"
    )
    audit_rows = audit_rows.fillna({"loaded": False}).withColumn(
        "run_time", timestamp_ntz_literal(run_time)
    )
    change.append(ARRIVALS, audit_rows)

    def load_feed(feed: Feed) -> list[Delivery]:
        deliveries = Delivery.from_profiles(
            latest_files.filter(F.col("kind") == feed.kind)
        )
        if deliveries:
            replace_months(
                change, feed, workbooks.to_raw_rows(fields, feed), deliveries
            )
        return deliveries

    loaded_deliveries = map_concurrently(warehouse.spark, load_feed, FEEDS)
    record_loads(change, dict(zip(FEEDS, loaded_deliveries, strict=True)), run_time)


def _summarize_files(fields: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file in the feed. An empty snapshot still maps to a month and clears it."""
    files = workbooks.select_file_metadata(fields).filter(F.col("kind") == feed.kind)
    profile = profile_deliveries(workbooks.to_raw_rows(fields, feed), feed)
    month = (
        F.col(MONTH)
        if feed.holds_orders
        else F.when(~F.col("unreadable"), month_from_file_name(feed))
    )
    reason = F.when(F.col("unreadable"), "unreadable").when(month.isNull(), "no_month")
    summaries = files.select(*DELIVERY_KEY, "kind", "unreadable").join(
        profile, DELIVERY_KEY, "left"
    )
    return summaries.withColumns({MONTH: month, "reason": reason})


def _get_last_loaded_files(arrivals: DataFrame) -> DataFrame:
    """Return the most recently loaded file for each kind and month."""
    loaded = arrivals.filter("loaded")
    return get_latest_per_key(loaded, ["kind", MONTH], ["run_time"], DELIVERY_KEY).drop(
        "run_time"
    )
