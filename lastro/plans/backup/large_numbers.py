"""Detection of text columns that lose precision when a spreadsheet parses them as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.cells import is_large_number, is_number
from lastro.operators.relational import build_variant_structs
from lastro.schema import Table


def profile_large_number_columns(df: DataFrame, table: Table) -> DataFrame:
    """Count non-null, numeric and large numeric values per text column in a single table scan."""
    counts = {
        column: (
            F.count(column).alias("filled"),
            F.count_if(is_number(column)).alias("numeric_values"),
            F.count_if(is_large_number(column)).alias("large_values"),
        )
        for column in table.text_columns
    }
    return (
        df.agg(build_variant_structs("column_name", counts).alias("counts"))
        .select(F.lit(table.name).alias("table_name"), F.inline("counts"))
        .withColumn("needs_text_format", F.col("large_values") > 0)
    )
