"""Maturities and yields of fixed-income orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.amounts import safe_divide, total
from lastro.functions.dates import month_start
from lastro.operators.quantiles import exact_median
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize
from lastro.schema import ADVISOR, CLIENT, MONTH


def maturity_ladder(rf_orders: DataFrame) -> DataFrame:
    """Return the amount maturing after the latest order date, per advisor and maturity month.

    A holding is a client's net purchases of one security. It is attributed to the advisor on its
    latest order, and is included only if positive.
    """
    as_of = rf_orders.agg(F.max("data_ordem")).scalar()
    is_complete = (
        F.isnotnull(CLIENT) & F.isnotnull("ticker") & F.isnotnull("data_ordem")
    )
    return (
        rf_orders.filter(is_complete & (F.col("data_vencimento") > as_of))
        .groupBy(CLIENT, "ticker", "data_vencimento")
        .agg(
            F.sum("volume").alias("amount"),
            F.max_by(ADVISOR, F.struct("data_ordem", "id")).alias(ADVISOR),
        )
        .filter(F.col("amount") > 0)
        .groupBy(ADVISOR, month_start("data_vencimento").alias("maturity_month"))
        .agg(
            F.count("*").alias("holdings"),
            F.count_distinct(CLIENT).alias("accounts"),
            total("amount").alias("amount_due"),
        )
    )


def rate_spread(rf_orders: DataFrame) -> DataFrame:
    """Return the client yield and desk spread on purchases, per month, asset type and index.

    Means are weighted by volume. The median is exact and unweighted.
    """
    keys = [MONTH, "tipo_ativo", "indexador"]
    weight = F.col("volume").cast("double")
    by_spread = materialize(
        rf_orders.withColumn("spread", F.col("taxa_tmr") - F.col("taxa_cliente"))
        .filter((F.col("volume") > 0) & F.isnotnull(MONTH) & F.isnotnull("spread"))
        .groupBy(*keys, "spread")
        .agg(
            F.count("*").alias("orders"),
            F.sum("volume").alias("volume"),
            F.sum(weight * F.col("taxa_cliente")).alias("yield"),
        )
    )
    means = by_spread.groupBy(*keys).agg(
        F.sum("orders").alias("order_count"),
        total("volume").alias("volume"),
        safe_divide(F.sum("yield"), F.sum("volume")).alias("mean_taxa_cliente"),
        safe_divide(F.sum(weight * F.col("spread")), F.sum("volume")).alias(
            "mean_spread"
        ),
    )
    medians = exact_median(by_spread, keys, "spread", "orders")
    return join_null_safe(
        means, medians.withColumnRenamed("median", "median_spread"), keys
    )
