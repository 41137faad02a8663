"""Label encoding of key columns and masking of measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lastro.functions.display import mask_amount, mask_count, mask_mean
from lastro.operators.encoding import label_encode
from lastro.plans.reports.monthly import BY_ADVISOR, CLIENT_COUNTS, MEASURES
from lastro.schema import ADVISOR, CLIENT, CUSTODY, INFLOW, MONTH, REVENUE

# Masking the mean balance uses its exact value, so its denominator (balance_rows) is required.
MASKED_REPORT_INPUT_COLUMNS = (*MEASURES, "balance_rows")


def mask_report(report_df: DataFrame) -> DataFrame:
    """Encode and mask the advisor report, which must include ``MASKED_REPORT_INPUT_COLUMNS``."""
    masked_cols = (_mask_measure(measure).alias(measure) for measure in MEASURES)
    return label_encode(report_df, BY_ADVISOR).select(*BY_ADVISOR, *masked_cols)


def mask_positions(positions_df: DataFrame) -> DataFrame:
    """Label-encode each position's month, account, advisor and profession, and mask its amounts."""
    keys = (MONTH, CLIENT, ADVISOR, "profissao")
    amount_cols = (CUSTODY, INFLOW, REVENUE)
    encoded_df = label_encode(positions_df.select(*keys, *amount_cols), keys)
    return encoded_df.select(
        *keys,
        *(mask_amount(amount_col).alias(amount_col) for amount_col in amount_cols),
    )


def _mask_measure(measure: str) -> Column:
    if measure in CLIENT_COUNTS:
        return mask_count(measure)
    if measure == "saldo_cliente_medio":
        return mask_mean("saldo_cliente_total", "balance_rows")
    return mask_amount(measure)
