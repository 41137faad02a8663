"""Test the workbook jobs against a reference reader and on edge-case files."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from fnmatch import fnmatchcase
from random import Random
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from lastro import crosscheck
from lastro.feeds import (
    BALANCES,
    FEEDS,
    ORDER_FEEDS,
    POSITIONS,
    WAREHOUSE_TABLES,
    Feed,
    CellFormat,
)
from lastro.functions.cells import MISSING_MARKERS
from lastro.plans.intake import archive, queries
from lastro.schema import LEDGER, WORKBOOKS
from lastro.streaming.queries import stream_report_files, watch_with_ledger
from tests.builders import (
    add_parquet_file,
    make_dataframe,
    build_xlsx_package,
    values,
    build_workbook,
    write_tables,
)
from tests.compare import assert_same_rows, connect_duckdb
from tests.spreadsheet import NumericCell, read_sheet


class Report(NamedTuple):
    name: str
    modified: object
    feed: Feed
    readable: bool
    headers: dict[int, str]
    rows: dict[int, dict[int, str]]


@pytest.fixture(scope="module")
def sample(data):
    return str(data / "sf0.01")


@pytest.fixture(scope="module")
def reports(sample):
    parsed_reports = []
    for file in pq.read_table(f"{sample}/workbooks.parquet").to_pylist():
        name, modified_at, content = file.values()
        for feed in (f for f in FEEDS if fnmatchcase(name, f"{f.kind}_*_*.xlsx")):
            cells = read_sheet(content)
            rows = defaultdict(dict)
            for (row, column), value in sorted((cells or {}).items()):
                if value not in MISSING_MARKERS:
                    rows[row][column] = value
            parsed_reports.append(
                Report(
                    name, modified_at, feed, cells is not None, rows.pop(1, {}), rows
                )
            )
    return parsed_reports


@pytest.fixture(scope="module")
def stated(reports, sample, tmp_path_factory):
    """Yield a function that runs reference SQL in DuckDB over the sheet rows.

    The rows are loaded into the raw tables with numeric cells formatted as text.
    """

    def format_raw_cell(value, cell_format):
        if isinstance(value, NumericCell) and cell_format in (
            CellFormat.REAIS,
            CellFormat.PERCENT,
        ):
            scaled = Decimal(value) * (100 if cell_format is CellFormat.PERCENT else 1)
            return f"{scaled:f}".replace(".", ",")
        return value

    rows_by_table = defaultdict(list)
    for table in WAREHOUSE_TABLES:
        rows_by_table[table.name] = pq.read_table(
            f"{sample}/{table.folder}"
        ).to_pylist()
    for report in reports:
        for row_number, cells in report.rows.items():
            row = {
                "linha": row_number,
                "nome_arquivo": report.name,
                "modificado_em": report.modified,
            }
            for field in report.feed.fields:
                column = min(
                    (c for c, h in report.headers.items() if h == field.header),
                    default=0,
                )
                row[field.column] = format_raw_cell(cells.get(column), field.notation)
            rows_by_table[report.feed.raw.name].append(row)
    with connect_duckdb(
        write_tables(tmp_path_factory.mktemp("sheets"), **rows_by_table)
    ) as connection:

        def run_reference_query(name, clauses):
            return connection.sql(
                f"FROM ({crosscheck.statement(name)}) {clauses}"
            ).fetchall()

        yield run_reference_query


def test_extracted_cells_match_reference_reader(spark, sample, reports):
    expected = [
        (r.name, None, None, None, None, None, True) for r in reports if not r.readable
    ]
    for report in reports:
        for row, cells in report.rows.items():
            for column, cell in cells.items():
                value = (
                    (None, float(cell))
                    if isinstance(cell, NumericCell)
                    else (cell, None)
                )
                header = report.headers.get(column)
                expected.append((report.name, row, column, header, *value, False))
    assert_same_rows(queries.scan_xlsx_reports(spark, sample).collect(), expected)


def test_audit_flags_missing_duplicate_and_unknown_headers(spark, sample, reports):
    expected = []
    for report in (r for r in reports if r.readable):
        expected_headers = {field.header for field in report.feed.fields}
        for header in expected_headers | set(report.headers.values()):
            columns = [
                column for column, actual in report.headers.items() if actual == header
            ]
            problem = {0: "absent", 1: None}.get(len(columns), "repeated")
            if header not in expected_headers:
                problem = "unknown"
            if problem:
                blocks_load = header == "Data" and not columns
                first_column = min(columns, default=None)
                expected.append(
                    (
                        report.name,
                        header,
                        problem,
                        len(columns),
                        first_column,
                        blocks_load,
                    )
                )
    assert_same_rows(queries.audit_report_headers(spark, sample).collect(), expected)


@pytest.mark.parametrize(
    "query, feeds",
    [
        (queries.ingest_position_workbooks, [POSITIONS]),
        (queries.ingest_balance_workbooks, [BALANCES]),
        (queries.ingest_order_workbooks, ORDER_FEEDS),
    ],
)
def test_ingests_workbooks_into_typed_tables(
    spark, sample, reports, stated, tmp_path, query, feeds
):
    returned_count = query(spark, sample, str(tmp_path)).count()
    written_count = 0
    for feed in feeds:
        columns = ", ".join(feed.columns).replace("data_saldo", "name_date")
        date_filter = "WHERE data_ordem IS NOT NULL" if feed.holds_orders else ""
        select_sql = f"SELECT nome_arquivo, linha, name_date, {columns} {date_filter}"
        expected = stated(f"typed_{feed.kind}", select_sql)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{feed.kind}.parquet").collect(), expected
        )
        written_count += len(expected)
    assert returned_count == written_count
    expected_skipped = [
        (r.name, "no_date_header" if r.readable else "unreadable")
        for r in reports
        if r.feed in feeds
        and (not r.readable or r.feed.holds_orders and "Data" not in r.headers.values())
    ]
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_files.parquet")
    assert values(skipped_df, "nome_arquivo", "reason") == sorted(expected_skipped)


def test_stream_reports_status_and_totals_per_workbook(spark, sample, reports, stated):
    aggregate_sql = (
        "count(*), sum(amount) WHERE row_month = data_referencia GROUP BY ALL"
    )
    expected_totals = stated(
        "delivered_rows", f"SELECT nome_arquivo, data_referencia, {aggregate_sql}"
    )
    result_df = stream_report_files(spark, sample)
    non_empty_df = result_df.filter("row_count > 0").drop("kind", "status")
    assert_same_rows(non_empty_df.collect(), expected_totals)

    by_name = {row.nome_arquivo: row for row in result_df.collect()}
    seen_keys = set()
    assert len(by_name) == len(reports)
    for report in sorted(reports, key=lambda r: (r.modified, r.name), reverse=True):
        partition_key = report.feed.kind, by_name[report.name].data_referencia
        status = "superseded" if partition_key in seen_keys else "current"
        assert by_name[report.name].status == (
            status if partition_key[1] and report.readable else "failed"
        )
        seen_keys.add(partition_key)


def test_loads_out_of_order_files_into_existing_warehouse(
    spark, sample, reports, stated, tmp_path
):
    initial_tables = {
        t.name: pq.read_table(f"{sample}/{t.folder}").to_pylist()
        for t in WAREHOUSE_TABLES
    }
    files = pq.read_table(f"{sample}/{WORKBOOKS.folder}").to_pylist()
    Random(1).shuffle(files)
    input_dir = write_tables(tmp_path, **initial_tables)
    for batch in range(3):
        add_parquet_file(tmp_path, WORKBOOKS, files[batch::3])
        result_df = watch_with_ledger(spark, input_dir, str(tmp_path / "warehouse"))

    should_process = dict(
        values(
            queries.detect_changed_files(spark, sample),
            "nome_arquivo",
            "should_process",
        )
    )
    file_summaries = {
        row.nome_arquivo: row for row in stream_report_files(spark, sample).collect()
    }
    aggregate_sql = "table_name, data_referencia, count(*), sum(amount) GROUP BY ALL"
    totals = {
        row[:2]: row[2:] for row in stated("fact_rows", f"SELECT {aggregate_sql}")
    }
    statuses, seen_keys = [], set()
    for report in sorted(reports, key=lambda r: (r.modified, r.name), reverse=True):
        kind, month = report.feed.kind, file_summaries[report.name].data_referencia
        partition_key = f"tb_{kind}", month
        if not should_process[report.name] or not month:
            status, month = "failed" if should_process[report.name] else "skipped", None
        elif any(
            fnmatchcase(entry["nome_arquivo"], f"{kind}_{month:%Y%m}[0-3][0-9]_*")
            and (entry["nome_tabela"], entry["nome_arquivo"] == report.name)
            == (partition_key[0], False)
            and entry["ultima_modificacao"] > report.modified
            for entry in initial_tables[LEDGER.name]
        ):
            status = "outdated"
        elif partition_key in seen_keys:
            status = "superseded"
        else:
            status, totals[partition_key] = "current", file_summaries[report.name][-2:]
            seen_keys.add(partition_key)
        statuses.append((report.name, kind, month, status))
    assert len({row[3] for row in statuses}) == 5
    expected = [
        (*r, *(r[2] and totals.get((f"tb_{r[1]}", r[2])) or (0, 0))) for r in statuses
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert result_df.dtypes[-2:] == [
        ("month_rows", "bigint"),
        ("month_amount", "decimal(30,4)"),
    ]


def make_workbooks_df(spark, *contents):
    rows = [
        {"nome_arquivo": f"saldo_{n}_.xlsx", "conteudo": c}
        for n, c in enumerate(contents)
    ]
    return make_dataframe(spark, WORKBOOKS, rows)


def test_corrupt_workbook_yields_no_partial_results(spark):
    # Files corrupted on purpose for the test.
    valid_file = build_workbook(["Conta"], [1])
    row_xml = '<row r="2"><c r="A2"><v>1</v></c></row>'
    invalid_string_ref = '<row><c t="s"><v>5</v></c></row>'
    corrupt_files = (
        b"",
        valid_file[:-30],
        b"text",
        build_xlsx_package(row_xml + "<row>"),
        build_xlsx_package(row_xml + invalid_string_ref),
    )
    cells_df = archive.extract_sheet_cells(
        make_workbooks_df(spark, valid_file, *corrupt_files)
    )
    assert (
        values(cells_df, "unreadable", "number_value")
        == [(False, 1.0)] + [(True, None)] * 5
    )


def test_parses_xlsx_cell_types_and_date_systems(spark):
    parts = {
        "sharedStrings": "<si><r><t> a</t></r><r><t>b_x000D_ </t></r><rPh><t>hint</t></rPh></si>",
        "styles": '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
    }
    row_xml = (
        '<row/><row><c t="s"><v>0</v></c><c s="1"><v>45600.5</v></c><c s="2"><v>3</v></c><c/>'
        '<c t="str"><f>A1</f><v>x</v></c><c r="AB2" t="b"><v>1</v></c>'
        '<c t="e"><v>#N/A</v></c></row>'
    )
    serial_date_xml = '<row r="3"><c s="1"><v>1</v></c></row>'
    workbook_1904 = build_xlsx_package(
        serial_date_xml, '<workbookPr date1904="1"/>', **parts
    )
    cells_df = archive.extract_sheet_cells(
        make_workbooks_df(spark, build_xlsx_package(row_xml, **parts), workbook_1904)
    )
    assert values(
        cells_df, "sheet_row", "sheet_column", "text_value", "number_value"
    ) == [
        (2, 1, " ab\r ", None),
        (2, 2, "2024-11-04 12:00:00", None),
        (2, 3, None, 3.0),
        (2, 5, "x", None),
        (2, 28, "True", None),
        (3, 1, "1904-01-02 00:00:00", None),
    ]


def test_duplicate_header_uses_leftmost_column_even_if_empty(spark, tmp_path):
    content = build_workbook(
        ["Total", "Conta", "Total", "conta"], [None, 1, 5, 8], [2, None, 6, 9]
    )
    typed_df = archive.ingest(
        make_workbooks_df(spark, content), [BALANCES], str(tmp_path)
    )["saldo"]
    actual = values(typed_df, "sheet_row", "codigo_cliente", "saldo_total")
    assert actual == [(2, 1, None), (3, None, 2)]


def test_invalid_date_cell_becomes_null_without_failing_the_file(spark, tmp_path):
    header_xml = '<row><c t="inlineStr"><is><t>Data Posição</t></is></c></row>'
    cells = (
        's="1"><v>20241130',
        's="1"><v>-1e300',
        's="1"><v>x',
        't="d"><v>soon',
        's="1"><v>45600',
    )
    sheet_xml = header_xml + "".join(f"<row><c {cell}</v></c></row>" for cell in cells)
    content = build_xlsx_package(
        sheet_xml, styles='<cellXfs><xf/><xf numFmtId="14"/></cellXfs>'
    )
    file = {"nome_arquivo": "positivador_20241130_x.xlsx", "conteudo": content}
    typed_df = queries.ingest_position_workbooks(
        spark, write_tables(tmp_path, workbooks=[file])
    )
    assert [ts and ts.day for ts in values(typed_df, "data_posicao")] == [None] * 4 + [
        4
    ]
