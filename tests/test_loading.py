"""Tests for the loader's rules and side effects."""

from __future__ import annotations

import os

import pytest
from lastro.feeds import BALANCES, POSITIONS, RF_ORDERS, RV_ORDERS, WAREHOUSE_TABLES
from lastro.plans.intake.files import compare_with_ledger, report_files
from lastro.plans.loading import history, queries, setup
from lastro.plans.loading.inboxes import LandingFolderSource, RawTableSource
from lastro.schema import LEDGER, PROFESSIONS, WORKBOOKS
from lastro.sources.tables import Tables
from tests.builders import day, delivery, make_dataframe, values, write_tables

STORED_ROWS = {
    "tb_positivador": [
        {"id": 40, "data_posicao": "2024-10-31 23:59"},
        {"id": 70, "data_posicao": "2024-11-01"},
        {"id": 10},
    ],
    "tb_ordens_rf": [{"data_ordem": "2024-10-15"}, {"data_ordem": "2024-11-15"}],
    "tb_saldo": [{"data_saldo": "2024-11-01"}, {"data_saldo": "2024-12-01"}],
    "tb_profissao": [{"id": 5, "profissao": "Known"}, {"id": 2}],
}
RAW_ROWS = {
    "raw_positivador": [
        *delivery(POSITIONS, "20241031", "2024-11-02", {"data_posicao": "31/10/2024"}),
        *delivery(
            POSITIONS,
            "20241115",
            "2024-11-17",
            {
                "linha": 90,
                "codigo_cliente": "2",
                "data_posicao": "45610",
                "profissao": "A",
            },
            {
                "linha": 20,
                "codigo_cliente": "1",
                "data_posicao": "15/11/2024",
                "profissao": "B",
            },
            {"linha": 95, "data_posicao": "2024-11-15", "profissao": "Known"},
            {"linha": 30, "data_posicao": "31/10/2024", "profissao": "Rejected"},
            {"linha": 40, "data_posicao": "soon"},
        ),
    ],
    "raw_ordens_rf": delivery(
        RF_ORDERS,
        "20250101",
        "2025-01-02",
        {"data_ordem": "30/10/2024", "tipo_ativo": "Dropped"},
        {"data_ordem": "02/11/2024", "tipo_ativo": "Shared"},
        {"data_ordem": "Total"},
    ),
    "raw_ordens_rv": delivery(
        RV_ORDERS,
        "none",
        "2024-11-03",
        {"data_ordem": "02/11/2024", "tipo_produto": "Stock"},
        {"data_ordem": "02/11/2024", "tipo_produto": "Shared"},
    ),
    "raw_saldo": delivery(BALANCES, "20241115", "2024-11-17", {"codigo_cliente": "1"}),
}


def set_up_warehouse(spark, folder, **rows):
    source = Tables(spark, write_tables(folder / "source", **rows))
    return source, setup.initialize_warehouse(
        source, str(folder / "warehouse"), WAREHOUSE_TABLES
    )


def table_files(folder):
    return sorted(folder.glob("warehouse/tb_*/**/*.parquet"))


def statuses_and_reasons(outcomes):
    return [(outcome.status, outcome.reason) for outcome in outcomes]


def test_file_is_changed_when_mtime_differs_by_over_one_second(spark):
    cases = {
        "10:00:00": False,
        "10:00:01": False,
        "10:00:01.500": True,
        "09:59:58": True,
    }
    files = [
        {"nome_arquivo": f"saldo_{time}_.xlsx", "modificado_em": f"2024-01-01 {time}"}
        for time in cases
    ]
    ledger = [{**file, "ultima_modificacao": "2024-01-01 10:00"} for file in files]
    ledger += [{**file, "ultima_modificacao": "2020-01-01"} for file in files]
    result_df = compare_with_ledger(
        report_files(make_dataframe(spark, WORKBOOKS, files)),
        make_dataframe(spark, LEDGER, ledger),
    )
    expected = sorted(
        (f"saldo_{time}_.xlsx", is_changed) for time, is_changed in cases.items()
    )
    assert values(result_df, "nome_arquivo", "should_process") == expected


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolderSource(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "query",
    [queries.register_professions, queries.register_asset_types],
)
def test_lookup_registration_is_idempotent(spark, data, tmp_path, query):
    first_run = sorted(query(spark, str(data / "sf0.001"), str(tmp_path)).collect())
    assert (
        sorted(query(spark, str(data / "sf0.001"), str(tmp_path)).collect())
        == first_run
    )


@pytest.mark.parametrize("runs_per_change", [3, 100])
def test_history_replay_carries_state_between_runs(
    spark, tmp_path, monkeypatch, runs_per_change
):
    monkeypatch.setattr(history, "RUNS_PER_CHANGE", runs_per_change)
    balances = [
        *delivery(BALANCES, "20241101", "2025-01-01", {}),
        *delivery(BALANCES, "20241115", "2025-01-02", {}, {}),
        *delivery(BALANCES, "20241115", "2025-01-02 00:00:01", {}),
        *delivery(BALANCES, "final", "2025-01-03", {}),
        *delivery(BALANCES, "20241101", "2025-01-04", {}, {}, {}),
        *delivery(BALANCES, "20241115", "2025-01-05", {}),
    ]
    first, second = (
        {"data_posicao": "15/11/2024", "profissao": name} for name in ("Z", "A")
    )
    positions = [
        *delivery(POSITIONS, "20241115", "2025-01-05", first, {"data_posicao": "soon"}),
        *delivery(POSITIONS, "20241116", "2025-01-06", second, second, {}),
    ]
    source, warehouse = set_up_warehouse(
        spark, tmp_path, **STORED_ROWS, raw_saldo=balances, raw_positivador=positions
    )
    log_columns = (
        "status",
        "reason",
        "rows_deleted",
        "rows_inserted",
        "rows_dropped",
        "rows_after",
    )
    for _ in range(2):
        log_df = queries.load_log(spark, source.folder.root, warehouse.folder.root)
        assert values(log_df, "run_number", "kind", *log_columns) == [
            (1, "saldo", "skipped", "date_loaded", 0, 0, 0, 2),
            (2, "saldo", "loaded", "new", 1, 2, 0, 3),
            (3, "saldo", "skipped", "unchanged", 0, 0, 0, 3),
            (4, "saldo", "failed", "no_date", 0, 0, 0, 3),
            (5, "saldo", "loaded", "new", 2, 3, 0, 4),
            (6, "positivador", "loaded", "new", 1, 1, 1, 3),
            (7, "saldo", "loaded", "changed", 3, 1, 0, 2),
            (8, "positivador", "loaded", "new", 1, 2, 1, 4),
        ]
    assert values(warehouse.balances, "data_saldo") == [
        day("2024-11-15"),
        day("2024-12-01"),
    ]
    assert values(warehouse.positions, "profissao") == [None, None, "A", "A"]
    assert values(warehouse.read(POSITIONS.quarantine), "linha") == [2, 5]
    assert values(warehouse.read(PROFESSIONS), "id", "profissao")[2:] == [
        (6, "Z"),
        (7, "A"),
    ]
    assert [
        time.day for time in values(warehouse.read(LEDGER), "ultima_modificacao")
    ] == [4, 5, 5, 6]
