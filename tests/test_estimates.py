"""Validate approximate aggregates against exact results, and models against holdout months."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro import crosscheck
from lastro.feeds import ASSET_CLASSES, POSITIONS
from lastro.plans.advisors.queries import approx_custody_percentiles
from lastro.plans.models import allocation, churn, queries, revenue
from lastro.plans.trading.queries import approx_trading_clients
from lastro.sources.tables import Tables
from tests import awkward
from tests.builders import make_dataframe, values
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def sample(data):
    return str(data / "sf0.1")


def fetch_rows(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def fetch_holdout_examples(data_dir, columns, condition):
    return fetch_rows(
        data_dir,
        f"""
        WITH positions AS ({crosscheck.statement("monthly_positions")})
        SELECT now.codigo_cliente, now.data_referencia, {columns}
        FROM positions now
        LEFT JOIN positions next ON next.codigo_cliente = now.codigo_cliente
            AND next.data_referencia = now.data_referencia + INTERVAL 1 MONTH
        WHERE now.data_referencia >= '2024-07-01' AND {condition}
        """,
    )


def test_approx_distinct_clients_are_within_tolerance(spark, sample):
    exact = fetch_rows(
        sample,
        f"""
        SELECT data_referencia, codigo_assessor, count(*), count(DISTINCT codigo_cliente)
        FROM ({crosscheck.statement("all_orders")})
        WHERE codigo_cliente IS NOT NULL AND codigo_assessor IS NOT NULL AND data_ordem IS NOT NULL
        GROUP BY CUBE (data_referencia, codigo_assessor)
        """,
    )
    estimated = {
        row[:3]: row[3] for row in approx_trading_clients(spark, sample).collect()
    }
    assert estimated.keys() == {row[:3] for row in exact}
    assert all(
        abs(estimated[row[:3]] - row[3]) <= max(1, 0.05 * row[3]) for row in exact
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, sample):
    groups = fetch_rows(
        sample,
        """
        SELECT date_trunc('month', data_posicao)::DATE, segmento, list(net_em_m ORDER BY net_em_m)
        FROM tb_positivador WHERE data_posicao IS NOT NULL AND net_em_m IS NOT NULL GROUP BY ALL
        """,
    )
    actual = {
        row[:3]: row[3:] for row in approx_custody_percentiles(spark, sample).collect()
    }
    assert len(actual) == len(groups)
    for month, segment, amounts in groups:
        n = len(amounts)
        for quantile, value in zip(
            (0.1, 0.5, 0.9, 0.99), actual[month, segment, n], strict=True
        ):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_churn_scores_meet_auc_and_calibration_bounds_on_holdout(
    spark, sample, tmp_path
):
    rows = queries.churn_scores(spark, sample, str(tmp_path)).collect()
    label = "if(next.id IS NULL, NULL, next.evadiu_em_m IS NOT DISTINCT FROM 'Sim')"
    expected = fetch_holdout_examples(
        sample, label, "now.evadiu_em_m IS DISTINCT FROM 'Sim'"
    )
    assert_same_rows([row[:3] for row in rows], expected)

    churned_scores = np.array([row.score for row in rows if row.left_next_month])
    retained_scores = np.array(
        [row.score for row in rows if row.left_next_month is False]
    )
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc >= 0.72
    assert (
        0.6
        <= (churned_scores.sum() + retained_scores.sum()) / len(churned_scores)
        <= 1.6
    )
    report = spark.read.parquet(f"{tmp_path}/churn_scores_report.parquet").first()
    assert report.roc_area == pytest.approx(auc)


def test_revenue_forecast_beats_naive_baseline(spark, sample, tmp_path):
    rows = queries.revenue_forecast(spark, sample, str(tmp_path)).collect()
    revenue_columns = "now.receita_no_mes, next.receita_no_mes"
    expected = fetch_holdout_examples(
        sample, revenue_columns, "now.receita_no_mes IS NOT NULL"
    )
    assert_same_rows([row[:4] for row in rows], expected)

    cutoff = sorted({row.data_referencia for row in rows})[-2]
    eval_rows = [
        row[2:] for row in rows if row[3] is not None and row.data_referencia < cutoff
    ]
    baseline, actual, forecast = np.array(eval_rows, dtype=float).T
    mae = np.abs(actual - forecast).mean()
    assert mae <= 0.92 * np.abs(actual - baseline).mean()
    report = spark.read.parquet(f"{tmp_path}/revenue_forecast_report.parquet").first()
    assert report.mean_error == pytest.approx(mae)


@pytest.mark.parametrize("model", [churn.churn_scores, revenue.revenue_forecast])
def test_predictions_are_finite_and_have_no_future_leakage(spark, model):
    positions_df = make_dataframe(
        spark, POSITIONS.table, awkward.tables(seed=7)["tb_positivador"]
    )
    through_july = F.col("data_referencia") <= "2024-07-01"
    full_preds, truncated_preds = (
        {row[0]: row[-1] for row in model(df).filter(through_july).collect()}
        for df in (positions_df, positions_df.filter(through_july))
    )
    assert full_preds and all(
        0 <= value < float("inf") for value in full_preds.values()
    )
    assert truncated_preds == pytest.approx(full_preds, rel=1e-4)


def test_cluster_inertia_is_close_to_best_of_random_restarts(spark, sample, tmp_path):
    clusters_df = queries.allocation_clusters(spark, sample, str(tmp_path))
    positions_df = Tables(spark, sample).positions.withColumnRenamed(
        "id", "position_id"
    )
    df = clusters_df.join(positions_df, "position_id").select(
        "cluster", "distance", *ASSET_CLASSES
    )
    matrix = np.nan_to_num(np.array(df.collect(), dtype=float))
    labels = matrix[:, 0].astype(int)
    distances = matrix[:, 1]
    holdings = matrix[:, 2:].clip(0)
    points = holdings / holdings.sum(axis=1, keepdims=True)

    def compute_centroid_distances(assignments):
        centroids = np.array(
            [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        distance_matrix = np.linalg.norm(points[:, None] - initial_centroids, axis=2)
        for _ in range(60):
            distance_matrix = compute_centroid_distances(distance_matrix.argmin(axis=1))
        return (distance_matrix.min(axis=1) ** 2).sum()

    distance_matrix = compute_centroid_distances(labels)
    sizes = np.bincount(labels).tolist()
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), labels], abs=1e-9
    )
    assert (distance_matrix.argmin(axis=1) == labels).mean() >= 0.99
    assert (distances**2).sum() <= 1.2 * min(map(compute_kmeans_inertia, range(10)))
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    report_df = spark.read.parquet(f"{tmp_path}/allocation_clusters_report.parquet")
    assert values(report_df, "cluster", "clients") == list(enumerate(sizes))


def test_one_cluster_per_distinct_allocation_when_fewer_than_k(spark):
    holdings = [(1, 0), ("0.1", "0.2"), (3, 6), (1_000_000, "0.01"), (5, -1), (0, None)]
    rows = [
        {
            "codigo_cliente": n,
            "data_posicao": "2024-01-31",
            "net_fundos": a,
            "net_outros": b,
        }
        for n, (a, b) in enumerate(holdings)
    ]
    clusters_df, _ = allocation.allocation_clusters(
        make_dataframe(spark, POSITIONS.table, rows)
    )
    assert values(clusters_df, "codigo_cliente", "cluster") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 0),
    ]
    assert max(values(clusters_df, "distance")) < 1e-12
