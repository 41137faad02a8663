"""Test the published reports against hand-computed values and as views."""

from __future__ import annotations

import pytest
from lastro.plans.reports import queries
from tests.builders import day, values, write_tables


def test_office_totals_are_not_a_rollup_of_advisor_totals(spark, tmp_path):
    def make_rows(date_column, columns, *rows):
        names = "codigo_assessor", *columns
        return [
            {date_column: "2024-11-15", **dict(zip(names, row, strict=True))}
            for row in rows
        ]

    positions = ("A1", 100, "F"), ("A1", None, None), ("A2", 50, "M"), (None, 7, "F")
    data_dir = write_tables(
        tmp_path,
        tb_positivador=make_rows("data_posicao", ["net_em_m", "sexo"], *positions),
        tb_ordens_rf=make_rows(
            "data_ordem", ["volume"], ("A1", 30), ("A1", -80), ("A3", 20)
        ),
        tb_saldo=make_rows(
            "data_saldo", ["saldo_total"], ("A1", 10), ("A1", None), (None, 20)
        ),
    )
    measures = ["net_total", "clientes_pf", "clientes_pj", "volume_operado_rf"]
    measures += ["volume_operado_rv", "saldo_cliente_total", "saldo_cliente_medio"]
    assert values(
        queries.advisor_monthly(spark, data_dir), "codigo_assessor", *measures
    ) == [
        (None, 7, 1, 0, 0, 0, 0, 0),
        ("A1", 100, 1, 1, 50, 0, 10, 5),
        ("A2", 50, 1, 0, 0, 0, 0, 0),
    ]
    assert values(queries.office_monthly(spark, data_dir), *measures) == [
        (157, 3, 1, 30, 0, 30, 10)
    ]
