"""Queries that build individual dashboard tables or publish complete dashboards."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimrisk.distributed.scratch import new_scratch_path
from claimrisk.operators import summaries
from claimrisk.operators.scoring import assess_claims
from claimrisk.operators.upcoding import with_high_amount_flag
from claimrisk.plans import reporting, scoring
from claimrisk.plans.publishing import run_if_stale
from claimrisk.queries.data_folder import DataFolder, load

# Maps each overview chart to its (label column, value column).
_CHART_AXES = {
    "amount_histogram": ("bin", "claim_count"),
    "fraud_by_category": ("provider_category", "fraud_pct"),
    "monthly_volume": ("month", "claim_count"),
    "top_providers": ("provider_id", "avg_risk_score"),
    "risk_score_histogram": ("bin", "claim_count"),
}


def export_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main dashboard from the persisted scored claims and return its metrics in long format."""
    data = DataFolder(spark, data_dir)
    scored_path = data.output("scored_claims")
    run_if_stale(scoring.score_claims, spark, data.path("claims"), scored_path)
    tables = reporting.export_dashboards(
        spark, scored_path, new_scratch_path(spark, "dashboards")
    )
    return reporting.unpivot_dashboard_tables(tables)


def republish_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main dashboard before and after upserting submissions and return a per-metric diff."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "dashboards")
    return reporting.republish_dashboards(
        spark, data.path("claims"), data.path("claim_submissions"), output_path
    )


def export_bi_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the BI tables for the screened claims and return their metrics in long format."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "bi-dashboards")
    return reporting.unpivot_dashboard_tables(
        reporting.export_bi_dashboards(spark, data.path("screened_claims"), output_path)
    )


def claims_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables for the five overview charts and return one row per data point."""
    data = DataFolder(spark, data_dir)
    tables = reporting.overview_report(
        spark, data.path("claims"), new_scratch_path(spark, "charts")
    )
    tables["summary"] = tables["summary"].unpivot([], None, "figure", "number")
    chart_dfs = (
        tables[chart].selectExpr(
            f"'{chart}' AS chart",
            f"string({label_col}) AS label",
            f"double({value_col}) AS value",
        )
        for chart, (label_col, value_col) in (
            _CHART_AXES | {"summary": ("figure", "number")}
        ).items()
    )
    return reduce(DataFrame.union, chart_dfs)


def monthly_claim_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and flagged claim counts and amounts by month."""
    return summaries.monthly_claim_volumes().of(
        assess_claims(load(spark, data_dir, "claims"))
    )


def provider_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk score and flag rate per provider to prioritize reviews."""
    return summaries.provider_risk_scores().of(
        assess_claims(load(spark, data_dir, "claims"))
    )


def anomaly_rates_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate, mean claim amount and high-amount flag rate per category."""
    return summaries.anomaly_rates_by_category().of(
        with_high_amount_flag(load(spark, data_dir, "claims"))
    )


def risk_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and flagged claim counts and amounts over a cube of month, category and region."""
    return summaries.compute_drilldown_totals(
        assess_claims(load(spark, data_dir, "claims"))
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provider categories by fraud rate."""
    return summaries.rank_categories_by_fraud_rate(load(spark, data_dir, "claims"))


def bi_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate screened claims by month."""
    return summaries.bi_monthly_volumes().of(load(spark, data_dir, "screened_claims"))


def bi_provider_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate external screening scores and flags by provider."""
    return summaries.bi_provider_risk().of(load(spark, data_dir, "screened_claims"))


def bi_category_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of screened claims above the upcoding score threshold per category."""
    return summaries.bi_category_anomalies().of(
        load(spark, data_dir, "screened_claims")
    )
