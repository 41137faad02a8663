"""Parse a DataFrame of xlsx files into a DataFrame of sheet rows.

Python only extracts the raw cells; Spark expressions interpret their values. Workbooks are not
splittable, but a sheet holds at most 1,048,576 rows, so parsing is parallelized by file.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping, Set
from functools import partial
from itertools import islice, starmap
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.feeds import FEEDS, Feed
from lastro.functions.cells import MISSING_MARKERS, whole
from lastro.operators.partitioning import estimate_partition_count
from lastro.schema import FILE_NAME, LINE_NUMBER, MODIFIED_AT, Table
from lastro.sources.files import arrow_file_system
from lastro.sources.xlsx import DAMAGE, Cells, first_sheet

# Flags which feed fields came from numeric cells rather than text cells. This affects parsing:
# as currency, the text 1.234 is a thousand times the number 1.234.
NUMBER_CELLS = "number_cells"
# If this column is present, files are streamed from that URI and Spark never loads their content.
LOCATION = "location"

_HEADERS = {feed.kind: [field.header for field in feed.fields] for feed in FEEDS}
_MISSING = frozenset(MISSING_MARKERS)
_BATCH_ROWS = 10_000
_READ_BYTES = 4 << 20
_SHEET_ROW_SCHEMA = f"""
    {FILE_NAME} string, {MODIFIED_AT} timestamp_ntz, kind string, unreadable boolean, sheet_row int,
    columns array<int>, headers array<string>, texts array<string>, {NUMBER_CELLS} array<boolean>
"""

# Takes a file's kind and header row, and returns a function mapping a row to its four arrays.
_Layout = Callable[[str, dict[int, str]], Callable[[Cells], tuple]]


def read_cells(files: DataFrame) -> DataFrame:
    """Return one row per sheet row, with its non-empty cells in four parallel arrays.

    Each file also produces a metadata row with ``sheet_row`` 1, which holds its ``columns``,
    ``headers`` and ``unreadable`` flag. An unreadable file produces only that row.
    """
    return _parse_workbooks(files, _sparse_layout)


def read_fields(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Like ``read_cells``, but align each row's cells with its feed's fields, in field order."""
    return _parse_workbooks(files, partial(_fixed_layout, _HEADERS), tasks=tasks)


def read_headers(files: DataFrame) -> DataFrame:
    """Like ``read_cells``, but return only each file's metadata row."""
    return _parse_workbooks(files, None)


def read_exported_table(files: DataFrame, table: Table) -> DataFrame:
    """Read a table from exported workbooks whose headers match its column names.

    Parsing is strict: ``N/A`` is treated as text, and an unreadable file, a missing column or an
    invalid cast fails the read. Rows can therefore be emitted as they are parsed, so a task holds
    only one batch in memory regardless of sheet size.
    """
    layout = partial(_fixed_layout, {table.name: list(table.columns)})
    table_files = files.withColumn("kind", F.lit(table.name))
    df = _parse_workbooks(table_files, layout, frozenset(), hold_back=False)
    has_missing_columns = (
        F.size(F.array_except(F.lit(list(table.columns)), "headers")) > 0
    )
    parse_error = F.raise_error(
        F.concat(FILE_NAME, F.lit(f" is not an intact copy of {table.name}"))
    )
    is_data_row = F.when(F.col("sheet_row") > 1, True).when(
        has_missing_columns, parse_error
    )

    def cast_column(name: str, sql_type: str) -> Column:
        value = whole(name) if sql_type == "bigint" else F.col(name).try_cast(sql_type)
        return F.when(F.isnotnull(name), F.coalesce(value, parse_error)).alias(name)

    raw_columns = {
        name: F.get("texts", index) for index, name in enumerate(table.columns)
    }
    return (
        df.where(is_data_row)
        .withColumns(raw_columns)
        .select(*starmap(cast_column, table.columns.items()))
    )


def to_raw_rows(sheet_rows: DataFrame, feed: Feed) -> DataFrame:
    """Project one feed's ``read_fields`` rows to its raw table schema, plus ``number_cells``."""
    return sheet_rows.where(
        (F.col("kind") == feed.kind) & (F.col("sheet_row") > 1)
    ).selectExpr(
        f"CAST(sheet_row AS bigint) AS {LINE_NUMBER}",
        FILE_NAME,
        MODIFIED_AT,
        *(
            f"get(texts, {index}) AS {field.column}"
            for index, field in enumerate(feed.fields)
        ),
        NUMBER_CELLS,
    )


def select_file_metadata(sheet_rows: DataFrame) -> DataFrame:
    """Return the metadata row for each file."""
    return sheet_rows.where(F.col("sheet_row") == 1)


def _parse_workbooks(
    files: DataFrame,
    layout: _Layout | None,
    missing: Set[str] = _MISSING,
    tasks: int | None = None,
    hold_back: bool = True,
) -> DataFrame:
    """Parse workbooks into rows. ``hold_back`` buffers a file's rows until it is fully parsed."""
    # Parsing costs far more than shuffling the bytes, so repartition the files across all cores.
    tasks = tasks or estimate_partition_count(files)
    source = LOCATION if LOCATION in files.columns else "conteudo"
    repartitioned = files.select(FILE_NAME, MODIFIED_AT, "kind", source).repartition(
        tasks, FILE_NAME
    )
    schema = StructType.fromDDL(_SHEET_ROW_SCHEMA)
    read_rows = partial(_iter_sheet_rows, layout, missing)
    parse_batches = partial(
        _parse_workbook_batches, read_rows, to_arrow_schema(schema), hold_back
    )
    return repartitioned.mapInArrow(parse_batches, schema)


def _parse_workbook_batches(
    rows_of: Callable[[str, BinaryIO], Iterator[tuple]],
    schema: pa.Schema,
    hold_back: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in zip(*batch.columns, strict=True):
            name, modified_at, kind, source = (value.as_py() for value in file)
            metadata = name, modified_at, kind
            with _open(source) as content:
                try:
                    rows = ((*metadata, False, *row) for row in rows_of(kind, content))
                    parsed_batches = _to_record_batches(rows, schema)
                    yield from list(parsed_batches) if hold_back else parsed_batches
                except DAMAGE:
                    yield from _to_record_batches(
                        iter([(*metadata, True, 1, [], [], None, None)]), schema
                    )


def _open(source: str | bytes) -> BinaryIO:
    """Open a URI or in-memory bytes as a binary stream."""
    if not isinstance(source, str):
        return io.BytesIO(source)
    file_system, path = arrow_file_system(source)
    return io.BufferedReader(file_system.open_input_file(path), _READ_BYTES)


def _iter_sheet_rows(
    layout: _Layout | None, missing: Set[str], kind: str, content: BinaryIO
) -> Iterator[tuple]:
    headers: dict[int, str] = {}
    to_arrays = None
    for row_number, cells in first_sheet(content):
        non_empty_cells = {
            column: cell for column, cell in cells.items() if cell[0] not in missing
        }
        if row_number == 1:
            headers = {
                column: text for column, (text, _) in sorted(non_empty_cells.items())
            }
        elif non_empty_cells and layout:
            to_arrays = to_arrays or layout(kind, headers)
            yield row_number, *to_arrays(non_empty_cells)
    yield 1, list(headers), list(headers.values()), None, None


def _sparse_layout(kind: str, headers: dict[int, str]) -> Callable[[Cells], tuple]:
    return lambda cells: (
        list(cells),
        [headers.get(c) for c in cells],
        *zip(*cells.values()),
    )


def _fixed_layout(
    wanted: Mapping[str, list[str]], kind: str, headers: dict[int, str]
) -> Callable[[Cells], tuple]:
    first_column_by_header = {
        header: column for column, header in reversed(headers.items())
    }
    columns = [first_column_by_header.get(header) for header in wanted[kind]]
    return lambda cells: (
        None,
        None,
        *zip(*(cells.get(c, (None, False)) for c in columns)),
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)
