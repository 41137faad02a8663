"""Arithmetic on amounts, treating nulls as zero."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.schema import TOTAL_TYPE


def or_zero(amount: Column | str) -> Column:
    """Return the amount, or zero if it is null."""
    return F.coalesce(amount, F.lit(0))


def sum_amounts(amounts: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of several amount columns."""
    return reduce(add, map(or_zero, amounts))


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount over a group, or zero if it has no non-null values."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def abs_net_volume(volume: Column | str) -> Column:
    """Return a group's absolute traded volume after netting buys against sells."""
    return F.abs(total(volume))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
