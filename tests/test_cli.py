"""End-to-end CLI tests for the warehouse lifecycle."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lastro.cli import main

pytestmark = pytest.mark.usefixtures("spark")

HEADERS = ["Assessor", "Cliente", "Data Posição", "Net Em M", "Captação Líquida em M"]


def run(*args):
    return main([str(arg) for arg in args])


def test_backfill_load_and_replay_from_raw_tables(data, tmp_path, capsys):
    assert run("backfill", tmp_path, data / "sf0.001") == 0
    assert "loaded" in capsys.readouterr().out
    assert run("load", tmp_path, "--raw", data / "sf0.001", "--kinds", "saldo") == 0
    assert capsys.readouterr().out.count("unchanged") == 1
    assert run("replay", tmp_path, data / "sf0.001") == 1
    assert "no_date" in capsys.readouterr().out


def test_failed_backup_returns_nonzero_exit_code(tmp_path):
    assert run("backup", tmp_path / "absent", tmp_path / "backup") == 1
