"""Expressions for the client flags and labels in position rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.schema import MONTH

# The broker's values for a true flag and a corporate client. Only exact matches count.
YES = "Sim"
COMPANY = "PESSOA JURÍDICA"


def is_flag_set(flag: str) -> Column:
    """Check whether a flag is set, treating null as false."""
    return F.col(flag).eqNullSafe(YES)


def month_if_flag_set(flag: str) -> Column:
    """Return the row's month if the flag is set, otherwise null."""
    return F.when(is_flag_set(flag), F.col(MONTH))


def person_type() -> Column:
    """Return ``PJ`` for a company and ``PF`` otherwise."""
    return F.when(F.col("tipo_pessoa") == COMPANY, "PJ").otherwise("PF")
