"""Test the query plan properties needed to handle large and empty tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from lastro.catalog import get_all_queries
from lastro.operators.relational import join_null_safe
from lastro.plans.clients.holders import linked_accounts
from tests.builders import values

QUERIES = get_all_queries()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_positions", 0),
        ("client_monthly", 1),
        ("orders_as_of_snapshot", 1),
        ("rv_holdings", 1),
        ("unmatched_accounts", 1),
        ("advisor_monthly", 2),
        ("advisor_assignment_history", 2),
        ("repeated_rows_audit", 4),
    ],
)
def test_shuffle_count(spark, data, name, shuffles):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_executed_plan(QUERIES[name](session, str(data / "sf0.001"))).count(
            " Exchange "
        )
        == shuffles
    )


def test_top_clients_applies_group_limit_before_shuffle(spark, data):
    plan = get_executed_plan(
        QUERIES["top_clients_per_advisor"](spark, str(data / "sf0.001"))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_wide_cleaning_projection_skips_whole_stage_codegen(spark, data):
    assert get_executed_plan(
        QUERIES["clean_positions"](spark, str(data / "sf0.001"))
    ).startswith("Project")


def test_change_detection_prunes_file_content_column(spark, data):
    assert "conteudo" not in get_executed_plan(
        QUERIES["detect_changed_files"](spark, str(data / "sf0.001"))
    )


def test_join_with_own_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 999)
    )
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("catch_alls", [3, 4, 20])
def test_catch_all_accounts_do_not_cause_row_explosion(spark, catch_alls):
    """Each catch-all has every name and birth date; a cross join would yield 400 million pairs."""
    clients_df = spark.range(1, 20_001).selectExpr(
        f"explode(array_append(sequence(-{catch_alls}L, -1L), id)) AS codigo_cliente",
        "'Nome ' || id AS nome_cliente",
        "date_add(DATE'1950-01-01', CAST(id AS int)) AS data_nascimento",
    )
    holders_df = (
        linked_accounts(clients_df, clients_df).drop("codigo_cliente").distinct()
    )
    assert values(holders_df, "holder_id", "holder_accounts") == [
        (-catch_alls, 20_000 + catch_alls)
    ]
