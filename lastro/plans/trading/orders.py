"""Analyses of the combined order feeds and of variable-income orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.feeds import RF_ORDERS, RV_ORDERS
from lastro.functions.amounts import abs_net_volume, total
from lastro.operators.asof import join_as_of
from lastro.operators.relational import union_all
from lastro.schema import ADVISOR, CLIENT, CUSTODY, MONTH

MIN_TICKER_SHARE = 0.01

# 2^13 registers give a standard error of about 1.2%.
_HLL_BITS = 13


def all_orders(rf_orders: DataFrame, rv_orders: DataFrame) -> DataFrame:
    """Union both order feeds, with common ``kind``, ``tipo_ativo`` and ``receita`` columns."""
    fixed_income = rf_orders.withColumnRenamed("receita_a_dividir", "receita")
    variable_income = rv_orders.withColumnsRenamed(
        {"tipo_produto": "tipo_ativo", "receita_corretagem": "receita"}
    )
    feeds = (fixed_income, RF_ORDERS.kind), (variable_income, RV_ORDERS.kind)
    return union_all(orders.withColumn("kind", F.lit(kind)) for orders, kind in feeds)


def volume_by_asset_category(orders: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Aggregate orders, accounts, volume and revenue by month and asset type, with its category."""
    categories = asset_types.groupBy("tipo_ativo").agg(
        F.min_by("categoria", "id").alias("categoria")
    )
    totals = orders.groupBy(MONTH, "tipo_ativo").agg(
        F.count("*").alias("order_count"),
        F.count_distinct(CLIENT).alias("accounts"),
        total(F.abs("volume")).alias("gross_volume"),
        abs_net_volume("volume").alias("volume_operado"),
        total("receita").alias("receita"),
    )
    categorized = totals.join(categories, "tipo_ativo", "left")
    return categorized.select(MONTH, "tipo_ativo", "categoria", *totals.columns[2:])


def trading_clients(orders: DataFrame) -> DataFrame:
    """Count orders and approximate distinct clients by month and advisor. Totals have null keys.

    Each order is added to one HyperLogLog sketch, and the totals merge those sketches.
    """
    return (
        orders.filter(F.isnotnull(CLIENT) & F.isnotnull(ADVISOR) & F.isnotnull(MONTH))
        .groupBy(MONTH, ADVISOR)
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(CLIENT, _HLL_BITS).alias("clients"),
        )
        .cube(MONTH, ADVISOR)
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def frequent_tickers(
    rv_orders: DataFrame, min_share: float = MIN_TICKER_SHARE
) -> DataFrame:
    """Return the tickers that account for at least ``min_share`` of their month's orders.

    Callers may treat ``approx_orders`` as an estimate. It is currently exact: ticker cardinality
    is low enough that partial aggregation reduces the shuffle as much as a sketch would.
    """
    valid_orders = rv_orders.filter(F.isnotnull("ticker") & F.isnotnull(MONTH))
    ticker_counts = valid_orders.groupBy(MONTH, "ticker").agg(
        F.count("*").alias("approx_orders")
    )
    monthly_totals = ticker_counts.groupBy(MONTH).agg(
        F.sum("approx_orders").alias("month_orders")
    )
    return (
        ticker_counts.join(F.broadcast(monthly_totals), MONTH)
        .filter(F.col("approx_orders") / F.col("month_orders") >= min_share)
        .select(MONTH, "ticker", "month_orders", "approx_orders")
    )


def orders_as_of_snapshot(
    orders: DataFrame, positions: DataFrame, balances: DataFrame
) -> DataFrame:
    """Join each order to its client's latest position and balance as of the order date."""

    def build_history(
        df: DataFrame, name: str, date_column: str, *columns: str
    ) -> DataFrame:
        snapshot = F.struct(date_column, "id", *columns)
        return df.select(
            CLIENT, F.to_date(date_column).alias("data_ordem"), snapshot.alias(name)
        )

    histories = {
        "position": build_history(
            positions, "position", "data_posicao", ADVISOR, CUSTODY
        ),
        "balance": build_history(balances, "balance", "data_saldo", "saldo_total"),
    }
    position = F.col("position")
    balance = F.col("balance")
    return join_as_of(orders, histories, CLIENT, "data_ordem", "id").select(
        "id",
        CLIENT,
        "data_ordem",
        "volume",
        position["id"].alias("position_id"),
        position[ADVISOR].alias("advisor_of_record"),
        position[CUSTODY].alias(CUSTODY),
        balance["id"].alias("balance_id"),
        balance["saldo_total"].alias("saldo_total"),
        (F.col(ADVISOR) != position[ADVISOR]).alias("other_advisor"),
    )
