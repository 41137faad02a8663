"""Parsers for the text cells of a report.

Each takes the name of a string column. Missing, malformed or out-of-range values parse to null,
regardless of ANSI mode. Expressions are built as SQL strings because reports have dozens of
columns, and making a Column API call for every operator on every column takes longer than
cleaning a small report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.schema import MONEY_TYPE, RATE_TYPE

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Text in the date column that identifies footer rows in the broker's order sheets.
FOOTER_PHRASES = ("Total", "Nenhum Filtro Aplicado", "Filtros Aplicados")

_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]++\.?+[0-9]*+\z"
_EXCEL_SERIAL_PATTERN = r"^ *[0-9]{1,5}(?:\.[0-9]+)? *\z"
_TIME_PATTERN = r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_ISO_DATE_PATTERN = rf"^ *(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME_PATTERN} *\z"
_DAY_FIRST_DATE_PATTERN = (
    rf"^ *([0-9]{{1,2}})/([0-9]{{1,2}})/((?!0000)[0-9]{{4}})({_TIME_PATTERN}) *\z"
)
_WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def is_missing(cell: str) -> Column:
    """Check whether the cell is null, empty or a missing-value marker such as ``N/A``."""
    return F.expr(_is_missing_sql(cell))


def is_footer(date_cell: str) -> Column:
    """Check whether an order row is a footer, based on its date cell."""
    return is_missing(date_cell) | F.col(date_cell).rlike(
        "(?i)" + "|".join(FOOTER_PHRASES)
    )


def is_number(cell: str) -> Column:
    """Check whether the cell is a dot-decimal number of any magnitude."""
    return F.expr(_is_number_sql(f"`{cell}`"))


def is_large_number(cell: str) -> Column:
    """Check whether the cell is a number of magnitude 1e9 or more, which spreadsheets reformat."""
    cell = f"`{cell}`"
    # Cast only numeric strings, to avoid the cost of an exception for each failed cast.
    magnitude = f"abs(CAST(IF({_is_number_sql(cell)}, {cell}, '0') AS double))"
    # Values just below 1e9 round up to it as doubles, so check the first significant digit.
    return F.expr(
        f"{magnitude} > 1e9 OR ({magnitude} = 1e9 AND {cell} RLIKE '^[^1-9]*1')"
    )


def text(cell: str) -> Column:
    """Return the text unchanged, including whitespace, or null if it is missing."""
    return F.expr(f"IF({_is_missing_sql(cell)}, NULL, {cell})")


def advisor(cell: str) -> Column:
    """Normalize an advisor code: ``123`` and ``123.0`` become ``A123``; other text is unchanged."""
    return F.expr(rf"""CASE
            WHEN {cell} RLIKE r'^[0-9]+(?:\.0)?\z' THEN 'A' || substring_index({cell}, '.', 1)
            WHEN NOT {_is_missing_sql(cell)} THEN {cell}
        END""")


def number(cell: str, sql_type: str = MONEY_TYPE) -> Column:
    """Parse a dot-decimal number, rounding ties away from zero: ``1e3`` is 1000, ``1,5`` null."""
    return F.expr(_decimal_sql(cell, sql_type))


def whole(cell: str) -> Column:
    """Parse an integer-valued number: ``12.0`` is 12, ``1.5`` is null."""
    significant_digits = (
        f"trim(BOTH '0' FROM regexp_replace({cell}, '[eE].*|[^0-9]', ''))"
    )
    # A bigint has at most 19 significant digits. If the input has more, or has any but parses
    # to zero, the decimal only looks like an integer because it was rounded.
    is_integer = f"n % 1 = 0 AND length({significant_digits}) <= IF(n = 0, 0, 19)"
    fallback_sql = _let_sql(
        "n",
        _decimal_sql(cell, "decimal(38,19)"),
        f"IF({is_integer}, try_cast(n AS bigint), NULL)",
    )
    return F.expr(rf"""IF({cell} RLIKE r'^[0-9]{{1,18}}(?:\.0)?\z',
            CAST(substring_index({cell}, '.', 1) AS bigint), {fallback_sql})""")


def reais(cell: str) -> Column:
    """Parse Brazilian currency: ``-R$ 1.234,56`` is -1234.56 and ``1.234`` is 1234."""
    return F.expr(_brazilian_decimal_sql(cell, "R$", MONEY_TYPE))


def percent(cell: str) -> Column:
    """Parse a Brazilian percentage as a fraction: ``12,5%`` and ``12,5`` are 0.125."""
    percentage = _brazilian_decimal_sql(cell, "%", "decimal(18,6)")
    return F.expr(f"CAST({percentage} * 0.01 AS {RATE_TYPE})")


def timestamp(cell: str, day_zero: date) -> Column:
    """Parse a day-first or ISO date with optional time, or a serial date (epoch ``day_zero``)."""
    seconds = f"round(try_cast({cell} AS decimal(32,27)) * 86400BD)"
    return F.expr(f"""CASE
            WHEN {cell} RLIKE r'{_DAY_FIRST_DATE_PATTERN}' THEN try_cast(
                regexp_replace({cell}, r'{_DAY_FIRST_DATE_PATTERN}', '$3-$2-$1$4') AS timestamp_ntz)
            WHEN {cell} RLIKE r'{_EXCEL_SERIAL_PATTERN}'
                THEN TIMESTAMP_NTZ'{day_zero}' + CAST(CAST({seconds} AS bigint) AS INTERVAL SECOND)
            WHEN {cell} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({cell} AS timestamp_ntz)
        END""")


def _is_missing_sql(cell: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"({cell} IS NULL OR {cell} IN ({markers}))"


def _is_number_sql(cell: str) -> str:
    # Numeric strings always sort before ':', so a cheap comparison skips the regex for most text.
    return f"({cell} < ':' AND {cell} RLIKE r'{_NUMBER_PATTERN}')"


def _brazilian_decimal_sql(cell: str, unit: str, sql_type: str) -> str:
    for to_remove in (unit, ".", *_WHITESPACE_CHARS):
        cell = f"replace({cell}, '{to_remove}', '')"
    return _let_sql(
        "digits", f"replace({cell}, ',', '.')", _decimal_sql("digits", sql_type)
    )


def _decimal_sql(expr: str, sql_type: str) -> str:
    # Range-check scientific notation as a double first: for 1e-999999999, even try_cast to a
    # decimal would expand every digit and crash the task.
    magnitude = "abs(try_cast(written AS double))"
    fallback_sql = f"""CASE WHEN written RLIKE r'{_NUMBER_PATTERN}' THEN CASE
        WHEN {magnitude} < 1e-20 THEN CAST(0 AS {sql_type})
        WHEN {magnitude} < 1e20 THEN try_cast(written AS {sql_type})
    END END"""
    return f"""IF({expr} RLIKE r'{_PLAIN_NUMBER_PATTERN}',
        try_cast({expr} AS {sql_type}), {_let_sql("written", expr, fallback_sql)})"""


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    The lambda also deliberately excludes the cleaning from whole-stage codegen. With dozens of
    columns, codegen emits a method too large for the JVM to JIT-compile, which runs at half speed.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
