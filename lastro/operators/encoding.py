"""Order-preserving label encoding that masks the original values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.ordered import number_rows
from lastro.operators.relational import join_null_safe
from lastro.runtime import map_concurrently, materialize


def build_code_table(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a column with its zero-based rank as ``code``, nulls last."""
    values = materialize(df.select(column).distinct()).withColumn(
        "is_null", F.isnull(column)
    )
    return number_rows(values, ["is_null", column], "code", first=0).drop("is_null")


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values of the given columns with their ordinal codes."""
    code_tables = map_concurrently(
        df.sparkSession, lambda column: build_code_table(df, column), columns
    )
    for column, codes in zip(columns, code_tables, strict=True):
        df = (
            join_null_safe(df, codes, [column])
            .withColumn(column, F.col("code"))
            .drop("code")
        )
    return df
