"""Entry points for client analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.plans.clients import history, holders, returns
from lastro.sources.tables import Tables


def current_client_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one current record per client, with the latest advisor, name and risk profile."""
    tables = Tables(spark, folder)
    return history.current_profiles(tables.positions, tables.balances, tables.rv_orders)


def client_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate custody, inflow, revenue, trading and cash by client and month."""
    return history.client_monthly(*Tables(spark, folder).facts)


def advisor_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's advisor assignments with their validity periods."""
    return history.assignment_periods(Tables(spark, folder).positions)


def cash_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts overdrawn before settlement, with the custody available as cover."""
    tables = Tables(spark, folder)
    return history.cash_shortfalls(tables.balances, tables.positions)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each account to its holder by matching names and birth dates."""
    tables = Tables(spark, folder)
    return holders.linked_accounts(tables.positions, tables.balances)


def money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's monthly return on custody, net of deposits and withdrawals."""
    return returns.money_weighted_return(Tables(spark, folder).positions)
