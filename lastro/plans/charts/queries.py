"""Entry points for chart data queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.operators.encoding import build_code_table
from lastro.plans.charts import breakdowns, masking
from lastro.plans.charts.breakdowns import CHARTS, TOP, Chart
from lastro.plans.reports import monthly
from lastro.runtime import materialize, create_scratch_folder
from lastro.schema import ADVISOR
from lastro.sources.staging import publish_tables
from lastro.sources.tables import Tables


def masked_advisor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the advisor report with months and advisors encoded and all measures masked."""
    return masking.mask_report(_materialize_report(spark, folder))


def masked_report_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the masked advisor report to preview its layout."""
    return masked_advisor_report(spark, folder).orderBy(*monthly.BY_ADVISOR).limit(rows)


def masked_position_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return all position rows with encoded keys and masked amounts for client-level display."""
    return masking.mask_positions(Tables(spark, folder).positions)


def revenue_breakdown(spark: SparkSession, folder: str, top: int = TOP) -> DataFrame:
    """Return the top advisor-months by revenue, split into seven revenue sources."""
    return _build_position_chart(spark, folder, breakdowns.REVENUE, top)


def custody_breakdown(spark: SparkSession, folder: str, top: int = TOP) -> DataFrame:
    """Return the top advisor-months by assets under custody, split into seven asset classes."""
    return _build_position_chart(spark, folder, breakdowns.CUSTODY, top)


def inflow_breakdown(spark: SparkSession, folder: str, top: int = TOP) -> DataFrame:
    """Return the top advisor-months by net inflow, split into six channels including outflows."""
    return _build_position_chart(spark, folder, breakdowns.INFLOW, top)


def client_mix_breakdown(spark: SparkSession, folder: str, top: int = TOP) -> DataFrame:
    """Return the top advisor-months by client count, split into individuals and companies."""
    return _build_position_chart(spark, folder, breakdowns.CLIENT_MIX, top)


def volume_breakdown(spark: SparkSession, folder: str, top: int = TOP) -> DataFrame:
    """Return the top advisor-months by traded volume, split into fixed and variable income."""
    chart = breakdowns.VOLUME
    return _build_chart(
        monthly.advisor_monthly(Tables(spark, folder).facts, chart.measures), chart, top
    )


def rank_by_stacked_total(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the five breakdowns and the masked report, and return each chart's bar order.

    All six outputs come from one computation of the advisor report and are published together.
    """
    report = _materialize_report(spark, folder)
    advisor_codes = build_code_table(report, ADVISOR)
    outputs = {
        f"{c.name}_breakdown": breakdowns.breakdown(report, advisor_codes, c)
        for c in CHARTS
    }
    outputs["masked_advisor_report"] = masking.mask_report(report)
    published = publish_tables(
        output or create_scratch_folder(spark, "charts"), outputs
    )
    return breakdowns.bar_order(
        {c.name: published[f"{c.name}_breakdown"] for c in CHARTS}
    )


def _materialize_report(spark: SparkSession, folder: str) -> DataFrame:
    facts = Tables(spark, folder).facts
    return materialize(
        monthly.advisor_monthly(facts, masking.MASKED_REPORT_INPUT_COLUMNS)
    )


def _build_position_chart(
    spark: SparkSession, folder: str, chart: Chart, top: int
) -> DataFrame:
    report = monthly.position_totals(Tables(spark, folder).positions, chart.measures)
    return _build_chart(report, chart, top)


def _build_chart(report: DataFrame, chart: Chart, top: int) -> DataFrame:
    report = materialize(report)
    return breakdowns.breakdown(report, build_code_table(report, ADVISOR), chart, top)
