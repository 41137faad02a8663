"""Test that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lastro.feeds import BALANCES, POSITIONS, RV_ORDERS
from lastro.plans.loading import setup
from lastro.plans.loading.inboxes import LandingFolderSource
from lastro.schema import LEDGER, PROFESSIONS, WORKBOOKS
from lastro.sources.tables import Tables
from lastro.sources.warehouse import Warehouse
from lastro.streaming import aggregates, queries, report_files
from tests.builders import (
    add_parquet_file,
    day,
    delivery,
    values,
    build_workbook,
    write_tables,
)


def delete_last_commit(warehouse_path):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    last_commit = max(
        warehouse_path.glob("_streams/*/checkpoint/commits/[0-9]*"),
        key=lambda p: int(p.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_month_reverts_when_order_report_no_longer_covers_it(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, tb_ordens_rv=[{"data_ordem": "2024-10-05", "ticker": "stored"}]
    )
    arrivals = [
        ("2025-01-02", "10/10/2024", "newer", ["newer"]),
        ("2025-01-01", "11/10/2024", "older", ["newer"]),
        ("2025-01-02", "01/12/2024", "newer, December", ["newer, December", "older"]),
        ("2025-01-01", "02/12/2024", "older, December", ["newer, December", "stored"]),
    ]
    for row_number, (modified_at, order_date, ticker, expected) in enumerate(arrivals):
        row = {"linha": row_number, "data_ordem": order_date, "ticker": ticker}
        add_parquet_file(
            tmp_path, RV_ORDERS.raw, delivery(RV_ORDERS, "x", modified_at, row)
        )
        orders_df = queries.stream_order_loads(
            spark, input_dir, str(tmp_path / "warehouse")
        )
        assert values(orders_df, "ticker") == expected


def test_running_stream_picks_up_new_files(spark, tmp_path):
    raw_df = Tables(spark, write_tables(tmp_path)).stream(BALANCES.raw)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    streaming_query = aggregates.start_latest_balances(
        warehouse, raw_df, every="200 milliseconds"
    )
    try:
        for name_date in ("20241130", "20241031"):
            row = {"codigo_cliente": "1"}
            add_parquet_file(
                tmp_path, BALANCES.raw, delivery(BALANCES, name_date, "2025-01-01", row)
            )
            streaming_query.processAllAvailable()
            latest_df = aggregates.LATEST_BALANCES.read(warehouse)
            assert values(latest_df, "data_saldo") == [day("2024-11-30")]
    finally:
        streaming_query.stop()


def test_handles_out_of_order_workbooks_and_batch_replay(spark, tmp_path):
    def build_position_delivery(name_date, modified_at, *professions):
        position_date = f"{name_date[:4]}-{name_date[4:6]}-01"
        content = build_workbook(
            ["Profissão", "Data Posição"],
            *([name, position_date] for name in professions),
        )
        return delivery(POSITIONS, name_date, modified_at, {"conteudo": content})

    input_dir = write_tables(tmp_path)
    output_dir = tmp_path / "warehouse"
    first_batch = build_position_delivery(
        "20241130", "2024-12-02", "a", "b"
    ) + build_position_delivery("20241015", "2024-10-17", "c")
    add_parquet_file(tmp_path, WORKBOOKS, first_batch)
    queries.stream_report_files(spark, input_dir, str(output_dir))
    delete_last_commit(output_dir)

    late_files = build_position_delivery(
        "20241115", "2024-11-17", "late"
    ) + build_position_delivery("20241031", "2024-11-02")
    empty_file = delivery(POSITIONS, "20241129", "2025-01-01", {"conteudo": b""})
    add_parquet_file(tmp_path, WORKBOOKS, late_files + empty_file)
    statuses_df = queries.stream_report_files(spark, input_dir, str(output_dir))
    assert [
        row[1:] for row in values(statuses_df, "nome_arquivo", "status", "row_count")
    ] == [
        ("superseded", 1),
        ("current", 0),
        ("superseded", 1),
        ("failed", 0),
        ("current", 2),
    ]
    warehouse = Tables(spark, str(output_dir))
    assert values(warehouse.positions, "profissao") == ["a", "b"]
    assert values(warehouse.read(PROFESSIONS), "profissao") == ["a", "b", "c"]
    assert values(warehouse.read(LEDGER), "id") == [1, 2, 3]


@pytest.mark.parametrize("query", [queries.stream_traded_volume])
def test_rejects_streaming_from_fact_tables_with_monthly_overwrites(
    spark, tmp_path, query
):
    setup.create_tables(Warehouse(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="would count twice"):
        query(spark, str(tmp_path))
