"""What the models that look one month ahead have in common.

A case is a client's position in a month. Its features use that client's positions up to that
month only. Cases before a cut-off month train a model, and the later ones are scored by it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lastro.plans.clients.history import client_month_window
from lastro.schema import MONTH

TRAINING_CUTOFF = date(2024, 7, 1)


def next_month_value(value: Column | str) -> Column:
    """A value of the client's position in the next calendar month; null without one."""
    follows = F.lead(MONTH).over(client_month_window()) == F.add_months(MONTH, 1)
    return F.when(follows, F.lead(value).over(client_month_window()))


def trailing_positions_window(count: int) -> WindowSpec:
    """The case's position and those just before it."""
    return client_month_window().rowsBetween(1 - count, 0)


def split(cases: DataFrame, label: str, cut_off: date) -> tuple[DataFrame, DataFrame]:
    """The labelled cases before the cut-off, and all cases from then on."""
    early = F.col(MONTH) < F.lit(cut_off.isoformat()).cast("date")
    return cases.filter(early & F.isnotnull(label)), cases.filter(~early)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """The value within bounds; the lower bound if it is null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def linear_predictor(intercept: float, coefficients: list[float]) -> Column:
    """A fitted linear model over the array ``features``, as a native expression."""
    terms = (
        F.col("features")[index] * float(c) for index, c in enumerate(coefficients)
    )
    return sum(terms, F.lit(float(intercept)))
