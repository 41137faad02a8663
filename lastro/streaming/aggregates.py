"""Tables of traded volume, latest balances and milestones that follow their streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastro.feeds import BALANCES, RF_ORDERS
from lastro.functions.amounts import abs_net_volume, total
from lastro.functions.dates import month_start
from lastro.operators.relational import union_all
from lastro.plans.clients import milestones
from lastro.plans.clients.milestones import INFLOW_ORDER, MILESTONE
from lastro.plans.intake.cleaning import clean
from lastro.plans.loading.months import DELIVERY_COLUMNS
from lastro.plans.trading.orders import all_orders
from lastro.schema import (
    ADVISOR,
    CLIENT,
    INFLOW,
    LINE_NUMBER,
    MODIFIED_AT,
    MONEY_TYPE,
    MONTH,
    TOTAL_TYPE,
    Table,
)
from lastro.sources.warehouse import Transaction, Warehouse
from lastro.streaming import runner
from lastro.streaming.keyed import KeyedTable

# Counts only grow, so the version of a key with the greatest counts is its latest.
TRADED_VOLUME = KeyedTable(
    Table(
        "traded_volume",
        {
            MONTH: "date",
            ADVISOR: "string",
            "rf_orders": "bigint",
            "rv_orders": "bigint",
            "volume_operado_rf": TOTAL_TYPE,
            "volume_operado_rv": TOTAL_TYPE,
            "receita": TOTAL_TYPE,
        },
    ),
    keys=[MONTH, ADVISOR],
    order=["rf_orders", "rv_orders"],
)

LATEST_BALANCES = KeyedTable(
    Table(
        "latest_balances",
        {
            **{column: BALANCES.table.columns[column] for column in BALANCES.columns},
            **DELIVERY_COLUMNS,
            LINE_NUMBER: "bigint",
        },
    ),
    keys=[CLIENT],
    order=[BALANCES.dated_by, MODIFIED_AT, LINE_NUMBER],
)

_INFLOW_ORDER_COLUMNS = {"data_posicao": "timestamp_ntz", "id": "bigint"}

# The date and id are those of the client's last inflow so far.
MILESTONE_PROGRESS = KeyedTable(
    Table(
        "milestone_progress",
        {
            CLIENT: "bigint",
            "row_count": "bigint",
            "total_inflow": TOTAL_TYPE,
            MILESTONE: "date",
            **_INFLOW_ORDER_COLUMNS,
        },
    ),
    keys=[CLIENT],
    order=["row_count"],
)
INFLOW_HISTORY = KeyedTable(
    Table(
        "stream_inflows",
        {CLIENT: "bigint", **_INFLOW_ORDER_COLUMNS, INFLOW: MONEY_TYPE},
    ),
    [CLIENT],
    INFLOW_ORDER,
)


def start_traded_volume(
    warehouse: Warehouse,
    rf_orders: DataFrame,
    rv_orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``TRADED_VOLUME`` current. The state holds signed sums, so netting spans batches."""
    fixed = F.col("kind") == RF_ORDERS.kind
    volume = F.col("volume")
    totals = (
        all_orders(rf_orders, rv_orders)
        .groupBy(*TRADED_VOLUME.keys)
        .agg(
            F.count_if(fixed).alias("rf_orders"),
            F.count_if(~fixed).alias("rv_orders"),
            abs_net_volume(F.when(fixed, volume)).alias("volume_operado_rf"),
            abs_net_volume(F.when(~fixed, volume)).alias("volume_operado_rv"),
            total("receita").alias("receita"),
        )
    )
    return runner.start(
        warehouse, TRADED_VOLUME.table.name, totals, TRADED_VOLUME.upsert, every
    )


def start_latest_balances(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``LATEST_BALANCES`` current from raw cash rows. Older news never displaces newer."""
    usable = clean(raw, BALANCES).filter(
        F.isnotnull(CLIENT) & F.isnotnull(BALANCES.dated_by)
    )
    name = LATEST_BALANCES.table.name
    return runner.start(warehouse, name, usable, LATEST_BALANCES.upsert, every)


def start_milestones(
    warehouse: Warehouse, positions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``MILESTONE_PROGRESS`` current.

    A client whose new rows follow its old ones goes on from its stored total. Only a client with
    a late row, which can move or withdraw a milestone, has its history read again. Histories lie
    in a table and not in streaming state, where one client would have to fit one task.
    """
    inflows = milestones.inflows(positions).select(*INFLOW_HISTORY.table.columns)
    return runner.start(
        warehouse, MILESTONE_PROGRESS.table.name, inflows, _apply_inflows, every
    )


def _apply_inflows(change: Transaction, batch: DataFrame) -> None:
    new = INFLOW_HISTORY.append(change, batch)
    rows = union_all([new, *_read_prior_inflows(change, new)])
    reached = F.when(F.col("qualifies"), month_start("data_posicao")).otherwise(
        F.col(MILESTONE)
    )
    progress = (
        milestones.with_qualification(rows)
        .groupBy(CLIENT)
        .agg(
            F.sum(F.coalesce("row_count", F.lit(1))).alias("row_count"),
            total(INFLOW).alias("total_inflow"),
            F.min(reached).alias(MILESTONE),
            F.max(F.struct(*INFLOW_ORDER)).alias("last"),
        )
    )
    MILESTONE_PROGRESS.upsert(change, progress.select("*", "last.*"))


def _read_prior_inflows(change: Transaction, new: DataFrame) -> list[DataFrame]:
    """What came before a batch, for its clients: their progress or, if need be, their history.

    Progress stands in as one undated inflow, which sorts first and cannot date a milestone.
    """
    warehouse = change.warehouse
    place = F.struct(*INFLOW_ORDER)
    as_inflow = [CLIENT, "row_count", F.col("total_inflow").alias(INFLOW), MILESTONE]
    if not warehouse.has(MILESTONE_PROGRESS.table):
        return [MILESTONE_PROGRESS.read(warehouse).select(*as_inflow)]

    # Once held, a small batch is broadcast, and the large tables are filtered without a shuffle.
    firsts = change.hold(new.groupBy(CLIENT).agg(F.min(place).alias("first_new")))
    known = change.hold(
        MILESTONE_PROGRESS.read_near(warehouse, firsts).join(firsts, CLIENT)
    )
    late = known.filter(F.col("first_new") < place)
    return [
        known.filter(F.col("first_new") >= place).select(*as_inflow),
        change.hold(
            INFLOW_HISTORY.read_near(warehouse, late).join(late, CLIENT, "semi")
        ),
    ]
