"""Builders for small test tables and workbooks. All names and figures in the tests are synthetic."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lastro.feeds import Feed
from lastro.runtime import create_small_dataframe
from lastro.schema import Table
from tests.compare import ALL_TABLES

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,4)": pa.decimal128(20, 4),
    "decimal(18,8)": pa.decimal128(18, 8),
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def fill_defaults(table: Table, rows: Iterable[Mapping]) -> list[dict]:
    """Conform rows to the schema, parsing dates and defaulting to sequential ids and null values."""

    def cast_value(value: object, sql_type: str) -> object:
        if isinstance(value, str) and sql_type in ("date", "timestamp_ntz"):
            return (date if sql_type == "date" else datetime).fromisoformat(value)
        return (
            Decimal(str(value))
            if value is not None and "decimal" in sql_type
            else value
        )

    numbered_rows = (
        {"id": row_number, "linha": row_number, **row}
        for row_number, row in enumerate(rows, 1)
    )
    return [
        {c: cast_value(row.get(c), t) for c, t in table.columns.items()}
        for row in numbered_rows
    ]


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from the rows, matching the output of ``Tables.read``."""
    df = create_small_dataframe(
        spark, [row.values() for row in fill_defaults(table, rows)], table.columns
    )
    month_exprs = (
        [f"trunc({table.dated_by}, 'month') AS data_referencia"]
        if table.dated_by
        else []
    )
    return df.selectExpr("*", *month_exprs)


def add_parquet_file(folder: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a table's folder so streams never see a partial write."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()]
    )
    (folder / table.folder).mkdir(parents=True, exist_ok=True)
    temp_path = folder / table.folder / f".{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(fill_defaults(table, rows), schema), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all tables, leaving those not specified in ``rows`` empty."""
    for table in ALL_TABLES:
        add_parquet_file(folder, table, rows.pop(table.name, []))
    assert not rows
    return str(folder)


def delivery(
    feed: Feed, name_date: str, modified_at: str, *rows: Mapping
) -> list[dict]:
    """Build the raw rows for one report file."""
    file_metadata = {
        "nome_arquivo": f"{feed.kind}_{name_date}_x.xlsx",
        "modificado_em": modified_at,
    }
    return [{**file_metadata, **row} for row in rows]


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    collected = [
        tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()
    ]
    return collected if len(columns) > 1 else [value for (value,) in collected]


def build_workbook(*rows: Sequence) -> bytes:
    """Build an xlsx file with text and numeric cells, omitting cells whose value is None."""

    def render_cell(row_number: int, column_index: int, value: object) -> str:
        address = f"{'A' * (column_index // 26)}{chr(ord('A') + column_index % 26)}{row_number}"
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return build_xlsx_package(
        "".join(
            f'<row r="{row_number}">{"".join(render_cell(row_number, *c) for c in enumerate(row))}</row>'
            for row_number, row in enumerate(rows, 1)
        )
    )


def build_xlsx_package(sheet_data: str, properties: str = "", **parts: str) -> bytes:
    """Build an xlsx file with ``sheet_data`` in the first tab (stored second) and extra parts by type."""
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    relationships = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/data.xml"),
    }
    relationships |= {name: (name, f"{name}.xml") for name in parts}
    relationship_elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Links>{''.join(relationship_elements)}</Links>",
        )
        archive.writestr("xl/worksheets/sheet1.xml", sheet_template.format(""))
        archive.writestr("xl/data.xml", sheet_template.format(sheet_data))
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}.xml", f'<part xmlns="{SPREADSHEET_NS}">{xml}</part>'
            )
    return buffer.getvalue()
