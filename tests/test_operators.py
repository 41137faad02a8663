"""Test the operators against pure-Python reference implementations on data with a hot key."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from lastro import settings
from lastro.operators.components import connected_components
from lastro.operators.encoding import label_encode
from lastro.operators.ordered import (
    BLOCK_COLUMN,
    BlockedWindow,
    number_rows,
    rank_rows,
    running_max,
    running_sum,
)
from lastro.operators.partitioning import repartition_by_day
from lastro.operators.quantiles import approximate_percentiles, exact_median
from lastro.operators.restarts import running_sums_with_reset
from lastro.runtime import create_small_dataframe
from tests.builders import values

STEP_COLUMNS = {"key": "string", "step": "bigint", "value": "bigint"}


@pytest.fixture(params=["spark", "cutting"])
def session(request):
    return request.getfixturevalue(request.param)


def test_running_aggregates(session):
    rng = Random(1)
    keys = ["hot"] * 4 + [None] * 3 + [*"abcde"]
    rows = [
        (rng.choice(keys), n, rng.choice([None, *range(-9, 9)])) for n in range(400)
    ]
    expected, seen = [], defaultdict(list)
    for key, step, value in rows:
        seen[key] += [] if value is None else [value]
        expected.append(
            (step, sum(seen[key]) if seen[key] else None, max(seen[key], default=None))
        )
    window = BlockedWindow.by(
        create_small_dataframe(session, rows, STEP_COLUMNS), ["key"], ["step"]
    )
    result_df = window.with_running(
        sum=running_sum("value"), max=running_max("value")
    ).rows
    assert values(result_df, "step", "sum", "max") == expected


def test_ties_share_a_rank(session):
    rows = [("k" if n % 4 else None, n, n * n % 17 if n % 3 else 5) for n in range(200)]
    ranked_df = rank_rows(
        create_small_dataframe(session, rows, STEP_COLUMNS), ["key"], ["value"], "r"
    )
    expected = [
        (n, 1 + sum(k == key and v < value for k, _, v in rows))
        for key, n, value in rows
    ]
    assert values(ranked_df, "step", "r") == expected


def test_only_hot_key_is_split_into_blocks(cutting):
    df = cutting.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 999)
    )
    blocks = (
        BlockedWindow.by(df, ["key"], ["id"])
        .rows.groupBy("key", BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) < 3_000
    assert {
        key for key, n in Counter(block.key for block in blocks).items() if n > 1
    } == {None}


@pytest.mark.parametrize("block_rows", [3, 1_500])
def test_group_sizes_are_estimated_in_one_pass(spark, block_rows):
    session = spark.newSession()
    rows_scanned = spark.sparkContext.accumulator(0)
    session.conf.set(settings.BLOCK_ROWS, str(block_rows))

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    window = BlockedWindow.by(
        session.range(30_000).mapInArrow(count_rows, "id bigint"), [], ["id"]
    )
    assert rows_scanned.value == 30_000
    assert max(values(window.rows.groupBy(BLOCK_COLUMN).count(), "count")) < 3_000


def test_row_numbering_with_thousands_of_blocks(spark):
    session = spark.newSession()
    session.conf.set(settings.BLOCK_ROWS, "10")
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    numbered_df = number_rows(
        session.range(50_000).withColumn("down", -F.col("id")), ["down"], "n", 7
    )
    assert numbered_df.filter(F.col("n") + F.col("id") == 50_006).count() == 50_000


def test_label_encoding_uses_code_point_order_with_nulls_last(session):
    labels = ["A10", "A2", None, "A1", "A2", "\N{GRINNING FACE}", "ｚ", ""]
    df = create_small_dataframe(
        session, [(label, n, 0) for n, label in enumerate(labels)], STEP_COLUMNS
    )
    codes = [code for _, code in values(label_encode(df, ["key"]), "step", "key")]
    assert codes == [2, 3, 6, 1, 3, 5, 4, 0]


def test_running_sums_reset_at_threshold(session):
    rng = Random(2)
    series_by_key = {
        "steady": [3] * 150,
        "mixed": [
            rng.choice([-12, -3, 0, 0, 1, 2, 5, 9, 9, 10, 14]) for _ in range(250)
        ],
        "never": [-50, 9, 9],
        "level again": [9, 1, -4, 4, 9, 1],
        "spikes": [10, 10, -99, 10],
    }
    expected = []
    for key, series in sorted(series_by_key.items()):
        run_number, run_values = 0, []
        for step, value in enumerate(series):
            run_values.append(value)
            if max(value, sum(run_values)) >= 10:
                run_number += 1
                expected.append(
                    (key, step, run_number, sum(run_values), len(run_values))
                )
                run_values = []
    rows = [
        (key, *step)
        for key, series in series_by_key.items()
        for step in enumerate(series)
    ]
    runs_df = running_sums_with_reset(
        create_small_dataframe(session, rows, STEP_COLUMNS),
        "key",
        ["step"],
        "value",
        10,
    )
    assert values(runs_df, "key", "step", "run", "run_sum", "run_rows") == expected


def test_exact_median(session):
    rng = Random(3)
    groups = {
        key: rng.choices(range(40), k=n) for key, n in [(None, 200), ("a", 1), ("b", 2)]
    }
    groups |= {"odd": [1, 1, 5], "even": [1, 1, 4, 9]}
    rows = [
        (key, n, value)
        for key, group in groups.items()
        for value, n in Counter(group).items()
    ]
    medians_df = exact_median(
        create_small_dataframe(session, rows, STEP_COLUMNS), ["key"], "value", "step"
    )
    assert dict(medians_df.collect()) == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_percentiles_preserve_decimal_precision(spark):
    texts = (
        "9999999999999999.9999",
        "-1234567890123456.7891",
        "99999999999.9999",
        "0.0001",
    )
    rows = [(text, Decimal(text)) for text in texts]
    amounts_df = create_small_dataframe(
        spark, rows, {"key": "string", "amount": "decimal(20,4)"}
    )
    result_df = approximate_percentiles(
        amounts_df, ["key"], "amount", {"p50": 0.5}, 1000
    )
    assert values(result_df, "key", "p50") == sorted(rows)


def test_connected_components(spark):
    nodes = Random(4).sample(range(-500, 500), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [
        *pairwise(chain),
        *((max(star), n) for n in star),
        *pairwise(ring + ring[:1]),
    ]
    result_df = connected_components(
        create_small_dataframe(spark, edges * 2, {"a": "bigint", "b": "bigint"})
    )
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert values(result_df, "node", "root") == sorted(expected)


def test_repartition_splits_skewed_day_and_colocates_small_days(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    offset = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100).cast("int")
    df = session.range(24_000, numPartitions=12).withColumn(
        "day", F.date_add(F.lit(date(2024, 1, 1)), offset)
    )
    repartitioned_df = repartition_by_day(df, "day", "id").withColumn(
        "task", F.spark_partition_id()
    )
    sizes = values(repartitioned_df.groupBy("task").count(), "count")
    assert (
        sum(sizes) == 24_000
        and sizes[-1] < 1.3 * 24_000 / len(sizes)
        and len(sizes) >= 12
    )
    assert repartitioned_df.select("task", "day").distinct().count() < 100 + len(sizes)
