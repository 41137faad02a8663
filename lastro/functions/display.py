"""Masking and scaling of numeric values for display.

Masking hides the exact value but reveals its magnitude, so it is not anonymization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_count(count: str) -> Column:
    """Mask a count as its first character plus one asterisk: 5 is ``5*`` and 1234 is ``1*``."""
    return F.expr(f"IF({count} = 0, '0', left(CAST({count} AS string), 1) || '*')")


def mask_amount(amount: str) -> Column:
    """Round to cents and mask all but the sign and first two digits: 12345.67 is ``12***.**``."""
    return _mask_amount(amount, f"floor(abs({amount}) + 0.005)")


def mask_mean(amount: str, count: str) -> Column:
    """Mask ``amount / count``, rounding from the exact quotient."""
    return _mask_amount(amount, f"(200 * abs({amount}) + {count}) DIV (200 * {count})")


def log_scale(value: str) -> Column:
    """Return ``log10(value + 1)`` for positive values and 0 otherwise, so outflows plot as zero."""
    clamped = F.greatest(F.col(value).cast("double"), F.lit(0.0))
    return F.log10(clamped + 1)


def _mask_amount(amount: str, integer_part: str) -> Column:
    digits = f"CAST({integer_part} AS string)"
    return F.expr(
        f"""IF({amount} = 0, '0', concat(
            IF({amount} < 0, '-', ''), regexp_replace({digits}, '(?<=..).', '*'), '.**'))"""
    )
