"""DuckDB statements that restate the results of the queries, as an independent check of them.

A statement lies in the ``sql`` folder beside its query and has the query's name. It expects each
table as a view. ``{{other}}`` stands for another statement, and ``{{typed_<kind>}}`` for a raw
table with its cells typed and the date of its file name as ``name_date``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from lastro.feeds import FEEDS, Feed, CellFormat
from lastro.functions.cells import MISSING_MARKERS

NUMBER_PATTERN_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# In the following, "@" stands for the cell, file name token or amount at hand.
NUMBER_SQL = "CASE WHEN regexp_full_match(@, {{number_pattern}}) THEN trim(@) END"
BRAZILIAN_NUMBER_SQL = (
    r"replace(regexp_replace(@, 'UNIT|[. \t\r\n\xA0]', '', 'g'), ',', '.')"
)
TIMESTAMP_SQL = r"""CASE
    WHEN regexp_full_match(@, ' *\d{1,5}(\.\d+)? *') THEN TIMESTAMP '1899-12-31'
        + to_seconds(round(try_cast(@ AS DECIMAL(30,20)) * 86400)::BIGINT)
    WHEN regexp_full_match(@, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)? *')
        THEN try_strptime(
            trim(@), ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
END"""
FILENAME_DATE_SQL = (
    r"CASE WHEN regexp_full_match(@, '\d{8}') THEN try_strptime(@, '%Y%m%d')::DATE END"
)

_DECIMAL_SQL = f"try_cast({NUMBER_SQL} AS DECIMAL(38,19))"
_BRL_SQL = NUMBER_SQL.replace("@", BRAZILIAN_NUMBER_SQL.replace("UNIT", r"R\$"))
_PERCENT_SQL = NUMBER_SQL.replace("@", BRAZILIAN_NUMBER_SQL.replace("UNIT", "%"))
CELL_SQL = {
    CellFormat.TEXT: "CASE WHEN @ NOT IN {{missing_markers}} THEN @ END",
    CellFormat.ADVISOR: r"""CASE
        WHEN regexp_full_match(@, '\d+(\.0)?') THEN 'A' || split_part(@, '.', 1)
        WHEN @ NOT IN {{missing_markers}} THEN @
    END""",
    CellFormat.WHOLE: f"CASE WHEN {_DECIMAL_SQL} = floor({_DECIMAL_SQL}) THEN try_cast({_DECIMAL_SQL} AS BIGINT) END",
    CellFormat.AMOUNT: f"try_cast({NUMBER_SQL} AS DECIMAL(20,4))",
    CellFormat.PRICE: f"try_cast({NUMBER_SQL} AS DECIMAL(18,8))",
    CellFormat.REAIS: f"try_cast({_BRL_SQL} AS DECIMAL(20,4))",
    CellFormat.PERCENT: f"try_cast(try_cast({_PERCENT_SQL} AS DECIMAL(34,20)) * 0.01 AS DECIMAL(18,8))",
    CellFormat.DATE: f"({TIMESTAMP_SQL})::DATE",
    CellFormat.TIMESTAMP: TIMESTAMP_SQL,
}


def exists(name: str) -> bool:
    """Whether SQL states the result of the query of this name."""
    return name in _load_sql_templates()


def statement(name: str) -> str:
    """A query's statement, complete with those that it builds on."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda other: f"({statement(other[1])})",
        _load_sql_templates()[name],
    )


@cache
def _load_sql_templates() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {
        "number_pattern": NUMBER_PATTERN_SQL,
        "missing_markers": MISSING_MARKERS_SQL,
        **{f"typed_{feed.kind}": _build_typed_select(feed) for feed in FEEDS},
        **{file.stem: file.read_text(encoding="utf-8") for file in files},
    }


def _build_typed_select(feed: Feed) -> str:
    cells = [
        f"{CELL_SQL[f.notation].replace('@', f.column)} AS {f.column}"
        for f in feed.fields
    ]
    token = f"split_part(nome_arquivo, '_', {feed.kind.count('_') + 2})"
    return f"""
        SELECT linha, nome_arquivo, modificado_em, {", ".join(cells)},
               {FILENAME_DATE_SQL.replace("@", token)} AS name_date
        FROM {feed.raw.name}
    """
