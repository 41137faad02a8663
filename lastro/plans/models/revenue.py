"""Forecast each client's revenue for next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.amounts import safe_divide
from lastro.plans.clients.history import monthly_positions
from lastro.plans.models.cases import (
    TRAINING_CUTOFF,
    trailing_positions_window,
    linear_predictor,
    next_month_value,
    split,
)
from lastro.runtime import materialize
from lastro.schema import CLIENT, CUSTODY, MONTH, REVENUE

LABEL = "next_receita"


def revenue_forecast(
    positions: DataFrame, cut_off: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast next month's revenue for positions with non-null revenue on or after the cutoff.

    The features are current revenue, trailing mean revenue, trailing yield times current custody,
    and custody itself. The model is linear in their square roots: revenue is skewed, and on that
    scale a single-pass least-squares fit approximates the median.
    """
    train_df, scoring_df = split(
        materialize(_build_examples(positions)), LABEL, cut_off
    )
    sqrt_forecast = F.greatest(_fit_revenue_model(train_df), F.lit(0.0))
    return scoring_df.select(
        CLIENT, MONTH, REVENUE, LABEL, (sqrt_forecast * sqrt_forecast).alias("forecast")
    )


def quality(forecasts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row with the MAE of the model and of a naive baseline repeating current revenue.

    Forecasts for the latest month are excluded, because that month is still open.
    """
    open_month = positions.agg(F.max(MONTH)).scalar()
    eval_df = forecasts.filter(
        F.isnotnull(LABEL) & (F.add_months(MONTH, 1) < open_month)
    )
    return eval_df.agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(F.col(LABEL) - F.col("forecast"))).alias("mean_error"),
        F.avg(F.abs(F.col(LABEL) - F.col(REVENUE)).cast("double")).alias(
            "naive_mean_error"
        ),
    )


def _build_examples(positions: DataFrame) -> DataFrame:
    window = trailing_positions_window(12)
    revenue = F.col(REVENUE).cast("double")
    custody_base = F.when(
        revenue.isNotNull(), F.greatest(CUSTODY, "net_em_m_1").cast("double")
    )
    custody_revenue = F.when(custody_base > 0, revenue)
    trailing_yield = safe_divide(
        F.sum(custody_revenue).over(window), F.sum(custody_base).over(window)
    )
    custody = F.last(F.col(CUSTODY).cast("double"), ignorenulls=True).over(window)
    features = (
        revenue,
        F.avg(revenue).over(window),
        trailing_yield * custody,
        custody / 10_000,
    )
    return (
        monthly_positions(positions, [REVENUE, CUSTODY, "net_em_m_1"])
        .select(
            CLIENT,
            MONTH,
            REVENUE,
            next_month_value(REVENUE).alias(LABEL),
            F.array(*map(_safe_sqrt, features)).alias("features"),
        )
        .filter(F.isnotnull(REVENUE))
    )


def _fit_revenue_model(train_df: DataFrame) -> Column:
    """Fit the model and return an expression for the square root of the forecast.

    Fall back to the square root of the trailing mean revenue if there is no training data.
    """
    if train_df.isEmpty():
        return F.col("features")[1]
    # Errors grow with account size. Down-weighting by size and capping outlier months keeps a
    # few large accounts from dominating the fit.
    scale = 1 + F.array_max("features")
    examples = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.least(_safe_sqrt(F.col(LABEL)), 10 * scale).alias("label"),
        (1 / (scale * scale)).alias("weight"),
    )
    model = LinearRegression(solver="normal", weightCol="weight", regParam=1e-6).fit(
        examples
    )
    return linear_predictor(model.intercept, model.coefficients)


def _safe_sqrt(amount: Column) -> Column:
    """Return the square root, treating null and negative amounts as zero."""
    return F.sqrt(F.greatest(amount, F.lit(0)))
