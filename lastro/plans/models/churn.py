"""Predict each client's probability of churning next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.amounts import sum_amounts, or_zero, safe_divide
from lastro.functions.clients import is_flag_set
from lastro.operators.ordered import BlockedWindow, running_sum
from lastro.plans.clients.history import client_month_window, monthly_positions
from lastro.plans.models.cases import (
    TRAINING_CUTOFF,
    clamp,
    trailing_positions_window,
    linear_predictor,
    next_month_value,
    split,
)
from lastro.runtime import materialize
from lastro.schema import CLIENT, CUSTODY, MONTH

LABEL = "left_next_month"

_TRADING_FLAGS = ("operou_bolsa", "operou_fundo", "operou_renda_fixa")


def churn_scores(positions: DataFrame, cut_off: date = TRAINING_CUTOFF) -> DataFrame:
    """Score positions on or after the cutoff, excluding clients who churn in that same month.

    The model is a logistic regression on withdrawals, inactivity and account size. Classes are not
    rebalanced, so the scores can be interpreted as probabilities.
    """
    train_df, scoring_df = split(
        materialize(_build_examples(positions)), LABEL, cut_off
    )
    return scoring_df.select(
        CLIENT, MONTH, LABEL, _fit_churn_model(train_df).alias("score")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of metrics on labelled examples: count, churn rate, mean score and ROC AUC."""
    churned = F.col(LABEL)
    by_score = materialize(
        scores.filter(churned.isNotNull())
        .groupBy("score")
        .agg(F.count_if(churned).alias("left"), F.count_if(~churned).alias("stayed"))
    )
    ranked = (
        BlockedWindow.by(by_score, [], ["score"])
        .with_running(so_far=running_sum("stayed"))
        .rows
    )
    concordant_pairs = F.sum(F.col("left") * (F.col("so_far") - F.col("stayed") / 2))
    num_examples = F.col("left") + F.col("stayed")
    return ranked.agg(
        or_zero(F.sum(num_examples)).alias("cases"),
        safe_divide(F.sum("left"), F.sum(num_examples)).alias("share_left"),
        safe_divide(F.sum(num_examples * F.col("score")), F.sum(num_examples)).alias(
            "mean_score"
        ),
        safe_divide(
            safe_divide(concordant_pairs, F.sum("left")), F.sum("stayed")
        ).alias("roc_area"),
    )


def _build_examples(positions: DataFrame) -> DataFrame:
    withdrawals = -or_zero("resgate_em_m")
    signals = {
        "leaving": is_flag_set("evadiu_em_m"),
        "drained": clamp(
            safe_divide(withdrawals, F.col(CUSTODY) + withdrawals), 0.0, 0.3
        ),
        "inactive": F.col("status").eqNullSafe("INATIVO"),
        "markets": sum_amounts(
            is_flag_set(flag).cast("int") for flag in _TRADING_FLAGS
        ),
        "deposited": or_zero("captacao_bruta_em_m") > 0,
        "committed": is_flag_set("fez_segundo_aporte"),
        "size": F.log1p(F.greatest(F.col(CUSTODY), F.lit(0))),
    }
    features = [
        *(F.col(name) for name in signals if name != "leaving"),
        F.lag("drained", default=0.0).over(client_month_window()),
        F.col("markets") == 0,
        F.avg("markets").over(trailing_positions_window(2)),
        F.avg("markets").over(trailing_positions_window(12)),
    ]
    return (
        monthly_positions(positions.withColumns(signals), list(signals))
        .select(
            CLIENT,
            MONTH,
            "leaving",
            next_month_value("leaving").alias(LABEL),
            F.array(*(feature.cast("double") for feature in features)).alias(
                "features"
            ),
        )
        .filter(~F.col("leaving"))
    )


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Return the fitted model's score expression, or a smoothed base rate if a class is missing."""
    num_examples, num_churned = train_df.agg(F.count("*"), F.count_if(LABEL)).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))
    examples = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    return 1 / (1 + F.exp(-linear_predictor(model.intercept, model.coefficients)))
