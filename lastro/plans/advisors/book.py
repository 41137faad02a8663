"""Composition and client retention of the office's book of business."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.amounts import or_zero, total
from lastro.functions.clients import is_flag_set, month_if_flag_set, person_type
from lastro.functions.dates import calendar_months_between
from lastro.operators.quantiles import approximate_percentiles
from lastro.plans.clients.history import monthly_positions
from lastro.runtime import materialize
from lastro.schema import CLIENT, CUSTODY, MONTH, REVENUE, TOTAL_TYPE

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def custody_cube(positions_df: DataFrame) -> DataFrame:
    """Build a monthly cube of accounts, custody and revenue by segment, person type and profession.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4, 2 and 1, respectively.

    A distinct count over the cube would shuffle every row eight times. Clients with a single row
    in a month cannot be double-counted, so they are pre-aggregated, and only the remaining
    clients keep their IDs for the distinct count.
    """
    dimensions = ["segmento", "tipo_pessoa", "profissao"]
    grouping_sets = [
        [MONTH, *(name for bit, name in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(2 ** len(dimensions))
    ]
    dated_df = positions_df.filter(F.isnotnull(MONTH)).withColumn(
        "tipo_pessoa", person_type()
    )
    multi_row_clients_df = materialize(
        dated_df.groupBy(MONTH, CLIENT).count().filter(F.col("count") > 1)
    )
    has_multiple_rows = F.isnotnull("count")
    preaggregated_df = (
        dated_df.join(multi_row_clients_df, [MONTH, CLIENT], "left")
        .groupBy(
            MONTH,
            *dimensions,
            F.when(has_multiple_rows, F.col(CLIENT)).alias("recurring_client"),
        )
        .agg(
            F.count(F.when(~has_multiple_rows, F.col(CLIENT))).alias("single_clients"),
            *(F.sum(amount_col).alias(amount_col) for amount_col in (CUSTODY, REVENUE)),
        )
    )
    return (
        preaggregated_df.groupingSets(grouping_sets, MONTH, *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            (F.sum("single_clients") + F.count_distinct("recurring_client")).alias(
                "accounts"
            ),
            total(CUSTODY).alias("net_total"),
            total(REVENUE).alias("receita_bruta_total"),
        )
        .select(
            MONTH,
            "rolled_up",
            *dimensions,
            "accounts",
            "net_total",
            "receita_bruta_total",
        )
    )


def custody_percentiles(positions_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate custody percentiles per month and segment using mergeable sketches."""
    valid_df = positions_df.filter(F.isnotnull(MONTH) & F.isnotnull(CUSTODY))
    return approximate_percentiles(
        valid_df, [MONTH, "segmento"], CUSTODY, _PERCENTILES, accuracy
    )


def cohort_retention(positions_df: DataFrame) -> DataFrame:
    """Compute retained clients and their custody by activation month and months since activation.

    Every cohort extends to the latest position month, even if all of its clients have churned.
    """
    cohort_month = F.min(month_if_flag_set("ativou_em_m")).over(
        Window.partitionBy(CLIENT)
    )
    is_retained = ~is_flag_set("evadiu_em_m")
    metrics = F.struct(
        F.count("*").alias("present"),
        F.count_if(is_retained).alias("retained"),
        F.sum(F.when(is_retained, F.col(CUSTODY))).alias("custody"),
    )
    latest_month = positions_df.filter(F.isnotnull(CLIENT)).agg(F.max(MONTH)).scalar()
    cohorts_df = (
        monthly_positions(positions_df, ["ativou_em_m", "evadiu_em_m", CUSTODY])
        .withColumn("cohort_month", cohort_month)
        .filter(F.col(MONTH) >= F.col("cohort_month"))
        .groupBy(
            "cohort_month", calendar_months_between("cohort_month", MONTH).alias("age")
        )
        .agg(metrics.alias("figures"))
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", "figures"))).alias(
                "by_age"
            )
        )
        .withColumn("last_month", latest_month)
    )
    cohort_ages = F.sequence(
        F.lit(0), calendar_months_between("cohort_month", "last_month")
    )
    cohort_size = F.col("by_age")[0]["present"]
    metrics_at_age = F.try_element_at("by_age", F.col("months_since"))
    return cohorts_df.withColumn("months_since", F.explode(cohort_ages)).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        or_zero(metrics_at_age["retained"]).alias("retained"),
        (or_zero(metrics_at_age["retained"]) / cohort_size).alias("retention"),
        or_zero(metrics_at_age["custody"]).cast(TOTAL_TYPE).alias("net_total"),
    )
