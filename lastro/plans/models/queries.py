"""Entry points for the models. Each writes its results and a summary report to ``output``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.plans.models import allocation, churn, revenue
from lastro.plans.models.allocation import NUM_CLUSTERS
from lastro.plans.models.cases import TRAINING_CUTOFF
from lastro.runtime import create_scratch_folder
from lastro.sources.staging import publish_tables
from lastro.sources.tables import Tables

logger = logging.getLogger(__name__)


def churn_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each client's next-month churn probability, training on months before the cutoff."""
    scores = churn.churn_scores(Tables(spark, folder).positions, cut_off)
    return _publish_model_outputs(output, "churn_scores", scores, churn.quality(scores))


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast each client's next-month revenue, training on months before the cutoff."""
    positions = Tables(spark, folder).positions
    forecasts = revenue.revenue_forecast(positions, cut_off)
    return _publish_model_outputs(
        output, "revenue_forecast", forecasts, revenue.quality(forecasts, positions)
    )


def allocation_clusters(
    spark: SparkSession, folder: str, output: str | None = None, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Segment clients by their allocation across the seven asset classes."""
    assignments, profiles = allocation.allocation_clusters(
        Tables(spark, folder).positions, k
    )
    return _publish_model_outputs(output, "allocation_clusters", assignments, profiles)


def _publish_model_outputs(
    output: str | None, name: str, results: DataFrame, report: DataFrame
) -> DataFrame:
    root = output or create_scratch_folder(results.sparkSession, "model")
    published = publish_tables(root, {name: results, f"{name}_report": report})
    for row in published[f"{name}_report"].collect():
        logger.info("%s: %s", name, row.asDict())
    return published[name]
