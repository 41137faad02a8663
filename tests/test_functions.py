"""Test column expressions against hand-computed values. The malformed cells are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lastro.functions import cells, display, filenames
from lastro.runtime import create_small_dataframe

D = Decimal


def evaluate(spark, function, inputs, sql_type="string", column="cell"):
    df = create_small_dataframe(
        spark, [(value,) for value in inputs], {column: sql_type}
    )
    # Force a shuffle so the expression is evaluated by generated code, not by the optimizer.
    return dict(df.repartition(1).select(column, function(column)).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def invalid(*texts):
    return dict.fromkeys([None, "", "N/A", *texts])


NOTATIONS = {
    "number": (
        cells.number,
        {
            **{"12.5": D("12.5"), "1e3": 1000, " +.5E1 ": 5, "5.": 5, "007": 7},
            **{"0.12345": D("0.1235"), "-0.00005": D("-0.0001"), "0.000049999": 0},
            **{
                "0e50": 0,
                "1e-999999999": 0,
                "9999999999999999.9999": D("9999999999999999.9999"),
            },
            **invalid(
                "1,5",
                "nan",
                "Infinity",
                "12d",
                "1e30",
                "1e2147483647",
                "1\n",
                "\t1",
                "٣",
            ),
            **invalid("9999999999999999.99995", ".", "-", "1 000"),
        },
    ),
    "whole": (
        cells.whole,
        {
            **{
                "12": 12,
                "12.0": 12,
                " -12.000 ": -12,
                "1.2e1": 12,
                "1200e-2": 12,
                "0e99": 0,
            },
            **{str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0" * 50 + "1": 1},
            **invalid(
                "1.5", "abc", "12,0", str(2**63), "1." + "0" * 30 + "1", "1e-30", "1e19"
            ),
        },
    ),
    "reais": (
        cells.reais,
        {
            **{"R$ 1.234,56": D("1234.56"), "-R$\xa012,50": D("-12.5"), "R$ -1": -1},
            **{"1.234": 1234, "1\t2\r\n3": 123, "1,5e2": 150},
            **invalid("-", "R$ -", "1,2,3", "(12,50)", "R $ 1", "r$ 1", "5%"),
        },
    ),
    "percent": (
        cells.percent,
        {
            **{"12,5%": D("0.125"), "12,5": D("0.125"), "1.050,5 %": D("10.505")},
            **{
                "0,0000005%": D("1e-8"),
                "0,00000049%": 0,
                "999999999999%": D("9999999999.99"),
            },
            **invalid("%", "CDI + 1,2%", "1000000000000%"),
        },
    ),
    "advisor": (
        cells.advisor,
        {
            **{"123": "A123", "123.0": "A123", "A123": "A123", "007": "A007"},
            **{text: text for text in ("123.00", " 123", "123\n", "-", "sem assessor")},
            **invalid("nan"),
        },
    ),
    "text": (
        cells.text,
        {
            **{t: t for t in (" ", " N/A", "Null", "007")},
            **invalid(*cells.MISSING_MARKERS),
        },
    ),
    "timestamp": (
        partial(cells.timestamp, day_zero=date(1899, 12, 31)),
        {
            "45600.5": datetime(2024, 11, 5, 12),
            "45600.999999": datetime(2024, 11, 6),
            "0.00015625": datetime(1899, 12, 31, 0, 0, 14),
            "02/11/2024": datetime(2024, 11, 2),
            " 2/1/2024 07:08:09 ": datetime(2024, 1, 2, 7, 8, 9),
            "2024-02-29": datetime(2024, 2, 29),
            "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
            "10/10/1582": datetime(1582, 10, 10),
            **invalid(
                "31/02/2024",
                "2024-1-2",
                "2024-11-02T10:00:00",
                "2/11/24",
                "123456",
                "-1",
            ),
            **invalid(
                "1/1/2024 24:00:00", "1/1/2024 10:00", "1/1/0000", "2024-11-02\n", "1e3"
            ),
        },
    ),
    "footer": (
        cells.is_footer,
        {
            **dict.fromkeys([None, "nan", "SUBTOTAL", "Filtros aplicados:\nx"], True),
            **dict.fromkeys(["02/11/2024", "a definir"], False),
        },
    ),
    "large number": (
        cells.is_large_number,
        {
            **dict.fromkeys(
                ["1000000000", " -001e9 ", "0.1e10", "1e999", "9" * 400], True
            ),
            **dict.fromkeys(
                [None, "999999999." + "9" * 20, "Infinity", "1000000000d"], False
            ),
        },
    ),
}


@pytest.mark.parametrize("notation", NOTATIONS)
def test_parses_cell_formats(either_mode, notation):
    function, cases = NOTATIONS[notation]
    assert evaluate(either_mode, function, cases) == cases


def test_serial_dates_use_the_given_epoch(spark):
    parse_timestamp = partial(cells.timestamp, day_zero=date(1899, 12, 30))
    assert evaluate(spark, parse_timestamp, ["45600"]) == {
        "45600": datetime(2024, 11, 4)
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("00159..-+e ", max_size=7), min_size=150, max_size=300))
def test_numeric_parsing_matches_python_decimal(spark, texts):
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *"
    expected_decimals = dict.fromkeys(texts)
    expected_integers = dict.fromkeys(texts)
    for text in filter(partial(re.fullmatch, number_pattern), texts):
        value = D(text.strip())
        if abs(value) < 10**16:
            expected_decimals[text] = value.quantize(
                D("0.0001"), ROUND_HALF_UP, Context(prec=40)
            )
        if abs(value) < 2**63 and value == int(value):
            expected_integers[text] = int(value)
    assert evaluate(spark, cells.number, texts) == expected_decimals
    assert evaluate(spark, cells.whole, texts) == expected_integers


def test_parses_report_kind_and_date_from_filename(spark):
    cases = {
        "saldo_20241102_04-11-2024-09-00-00.xlsx": ("saldo", date(2024, 11, 2)),
        "ordens_rf_20241231_x (1).xlsx": ("ordens_rf", date(2024, 12, 31)),
        "saldo_20241399_x.xlsx": ("saldo", None),
        "saldo_202411021_x.xlsx": ("saldo", None),
        "positivador__.xlsx": ("positivador", None),
        **dict.fromkeys(
            ["ordens_rv_1.xlsx", "~$saldo_1_2.xlsx", "saldo_1_2.XLSX"], (None, None)
        ),
    }

    def parse_filename(_):
        return F.struct(
            filenames.report_kind(), filenames.name_date(filenames.report_kind())
        )

    assert evaluate(spark, parse_filename, cases, column="nome_arquivo") == cases


def test_masks_amounts_and_counts(spark):
    amounts = {
        **{D("12345.67"): "12***.**", D("-1234.5"): "-12**.**", D("7.5"): "7.**"},
        **{
            D("0.4"): "0.**",
            D("-0.001"): "-0.**",
            D("99.995"): "10*.**",
            D("99.9949"): "99.**",
        },
        **{D(0): "0", None: None, D(10**25): "10" + "*" * 24 + ".**"},
    }
    counts = {5: "5*", 1234: "1*", -12: "-*", 0: "0", None: None}
    assert evaluate(spark, display.mask_amount, amounts, "decimal(30,4)") == amounts
    assert evaluate(spark, display.mask_count, counts, "bigint") == counts


def test_mask_mean_uses_exact_value(spark):
    count = 3 * 10**12
    sums = {
        D("99.995") * count: "10*.**",
        D("99.995") * count - D("0.0001"): "99.**",
        D(0): "0",
    }
    mask = partial(display.mask_mean, count=str(count))
    assert evaluate(spark, mask, sums, "decimal(30,4)") == sums


def test_log_scale_returns_zero_for_outflows(spark):
    cases = {999: 3.0, 0: 0.0, -5: 0.0, None: 0.0}
    assert evaluate(spark, display.log_scale, cases, "bigint") == cases
