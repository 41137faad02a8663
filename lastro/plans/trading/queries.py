"""Entry points for the trading analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.plans.trading import fixed_income, holdings, orders
from lastro.plans.trading.orders import MIN_TICKER_SHARE
from lastro.schema import ASSET_TYPES
from lastro.sources.tables import Tables


def volume_by_asset_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly orders, volume and revenue from both feeds by asset type and category."""
    tables = Tables(spark, folder)
    combined_orders = orders.all_orders(tables.rf_orders, tables.rv_orders)
    return orders.volume_by_asset_category(combined_orders, tables.read(ASSET_TYPES))


def approx_trading_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct trading clients per advisor and month, and in total."""
    tables = Tables(spark, folder)
    return orders.trading_clients(orders.all_orders(tables.rf_orders, tables.rv_orders))


def frequent_tickers(
    spark: SparkSession, folder: str, min_share: float = MIN_TICKER_SHARE
) -> DataFrame:
    """Return each month's most traded variable-income tickers."""
    return orders.frequent_tickers(Tables(spark, folder).rv_orders, min_share)


def orders_as_of_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each variable-income order with the advisor, custody and cash as of its date."""
    tables = Tables(spark, folder)
    return orders.orders_as_of_snapshot(
        tables.rv_orders, tables.positions, tables.balances
    )


def rv_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's monthly variable-income holdings at average cost, and realized P&L."""
    return holdings.monthly_holdings(Tables(spark, folder).rv_orders)


def rf_maturity_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fixed-income amounts maturing per advisor and month."""
    return fixed_income.maturity_ladder(Tables(spark, folder).rf_orders)


def rf_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute client yields and the desk's spread on fixed-income orders."""
    return fixed_income.rate_spread(Tables(spark, folder).rf_orders)
