"""Variable-income holdings at average cost, reconstructed from orders.

Each order depends on the state left by the previous one, but a client's orders do not have to be
processed in a single task:

* The quantity held is the running sum of signed quantities minus its running minimum (capped at
  zero), because that shortfall is exactly the quantity sold uncovered.
* Once quantities are known, each order is an affine transform of the cost basis. Composition is
  associative, so chunks of orders are reduced independently and then combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.amounts import safe_divide
from lastro.operators.ordered import (
    BLOCK_COLUMN,
    BlockedWindow,
    running_count,
    running_max,
    running_sum,
)
from lastro.schema import CLIENT, MONTH

_HOLDING_KEY = [CLIENT, "ticker"]
_QUANTITY_TYPE = "decimal(30,0)"
_ORDERS_PER_CHUNK = 4096


def monthly_holdings(orders: DataFrame) -> DataFrame:
    """Return units ``held`` and their ``cost`` after each month in which a client traded a ticker.

    A sale removes units at average cost, up to the quantity held. ``proceeds`` and ``cost_sold``
    are the sale value and cost basis of the month's covered sales. Any excess is reported as
    ``uncovered`` and does not affect the holding. Orders without a client, ticker, date, volume,
    side or positive quantity are excluded.
    """
    steps = _compute_order_cost_transforms(orders).withColumn(
        "stretch", F.expr(f"nth DIV {_ORDERS_PER_CHUNK}")
    )
    for chunk_keys in ([BLOCK_COLUMN, "stretch"], [BLOCK_COLUMN], []):
        steps = _merge_consecutive_steps(steps, [*_HOLDING_KEY, MONTH, *chunk_keys])

    holding_window = Window.partitionBy(*_HOLDING_KEY).orderBy(MONTH)
    preceding_window = holding_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_df = steps.withColumn(
        "earlier", F.collect_list("effect").over(preceding_window)
    )
    monthly_df = monthly_df.withColumn(
        "opening", _compose_cost_transforms(F.col("earlier")).added
    )
    opening_cost = F.col("opening")
    transform = F.col("effect")
    return monthly_df.select(
        *_HOLDING_KEY,
        MONTH,
        "held",
        (opening_cost * transform.stays + transform.added).alias("cost"),
        "proceeds",
        (opening_cost * transform.leaves + transform.sold).alias("cost_sold"),
        "uncovered",
    )


def _compute_order_cost_transforms(orders: DataFrame) -> DataFrame:
    quantity = F.col("quantidade")
    is_buy = F.col("lado") == "C"
    valid_orders = orders.dropna(subset=[*_HOLDING_KEY, "data_ordem", "volume"])
    valid_orders = valid_orders.filter((quantity > 0) & F.col("lado").isin("C", "V"))
    signed_qty = F.when(is_buy, quantity).otherwise(-quantity).cast("decimal(20,0)")
    running_totals = (
        BlockedWindow.by(valid_orders, _HOLDING_KEY, ["data_ordem", "id"])
        .with_running(net=running_sum(signed_qty), nth=running_count())
        .with_running(deepest=running_max(signed_qty - F.col("net")))
    )
    qty_before = F.col("net") - signed_qty + F.col("deepest")
    qty_after = F.greatest(qty_before + signed_qty, F.lit(0))
    covered_qty = F.greatest(qty_before - qty_after, F.lit(0))
    order_value = F.abs("volume").cast("double")
    transform = _cost_transform(
        stays=F.when(covered_qty > 0, safe_divide(qty_after, qty_before)).otherwise(
            1.0
        ),
        added=F.when(is_buy, order_value).otherwise(0.0),
        leaves=F.when(covered_qty > 0, safe_divide(covered_qty, qty_before)).otherwise(
            0.0
        ),
        sold=F.lit(0.0),
    )
    return running_totals.rows.withColumns(
        {
            "effect": transform,
            "held": qty_after.cast(_QUANTITY_TYPE),
            "proceeds": order_value * safe_divide(covered_qty, quantity),
            "uncovered": (qty_after - qty_before - signed_qty).cast(_QUANTITY_TYPE),
        }
    )


def _merge_consecutive_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive steps with the same ``keys`` by composing their cost transforms in order."""
    sorted_transforms = F.sort_array(F.collect_list(F.struct("nth", "effect")))[
        "effect"
    ]
    return steps.groupBy(*keys).agg(
        F.max("nth").alias("nth"),
        _compose_cost_transforms(sorted_transforms).alias("effect"),
        F.max_by("held", "nth").alias("held"),
        F.sum("proceeds").alias("proceeds"),
        F.sum("uncovered").cast(_QUANTITY_TYPE).alias("uncovered"),
    )


def _cost_transform(**fields: Column) -> Column:
    """Build a struct mapping cost c to ``stays * c + added``, with cost sold ``leaves * c + sold``."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compose_cost_transforms(transforms: Column) -> Column:
    def compose(acc: Column, step: Column) -> Column:
        return _cost_transform(
            stays=acc.stays * step.stays,
            added=acc.added * step.stays + step.added,
            leaves=acc.leaves + acc.stays * step.leaves,
            sold=acc.sold + acc.added * step.leaves + step.sold,
        )

    zero = F.lit(0.0)
    identity = _cost_transform(stays=F.lit(1.0), added=zero, leaves=zero, sold=zero)
    return F.aggregate(transforms, identity, compose)
