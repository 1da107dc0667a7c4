"""Jobs that publish CSV tables for dashboards and charts, each at ``<output>/<name>.csv``.

The returned tables read from those paths, so they are only valid until the output is republished.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import materialize, stash
from claimrisk.operators import distributions, summaries
from claimrisk.operators.distributions import AmountRange
from claimrisk.operators.providers import rank_providers_by_mean_score
from claimrisk.operators.scoring import (
    DEFAULT_RULES,
    SCORING_INPUT_COLUMNS,
    ScoringRules,
    assess_claims,
)
from claimrisk.operators.submissions import merge_submissions
from claimrisk.operators.summaries import SummarySpec, compute_summaries
from claimrisk.plans.inputs import LabelledClaims
from claimrisk.plans.publishing import (
    SortedTable,
    open_output_version,
    read_published_tables,
    write_tables,
)
from claimrisk.schemas import (
    CLAIMS,
    LABEL,
    PROCESSED_CLAIMS,
    SCORED_CLAIMS,
    SCREENED_CLAIMS,
    SUBMISSIONS,
)
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.tables import read_table, repartition_if_needed

MONTHLY_TABLE = "monthly_claim_volumes"
PROVIDER_TABLE = "provider_risk_scores"
CATEGORY_TABLE = "anomaly_rates_by_category"

Tables = dict[str, DataFrame]

_CHART_MARKERS_SCHEMA = "claims long, mean_amount double, threshold double"
_CELL_ID_COLUMNS = ["table_name", "row_key", "sub_key", "measure"]
# SQL expressions for the row_key and sub_key columns of each dashboard table.
_ROW_KEYS_BY_TABLE = {
    MONTHLY_TABLE: ("month", "'-'"),
    PROVIDER_TABLE: ("provider_id", "provider_category"),
    CATEGORY_TABLE: ("provider_category", "'-'"),
}


def export_dashboards(spark: SparkSession, scored_claims: str, output: str) -> Tables:
    """Publish the monthly, provider and category tables from a single scan of the scored claims."""

    def build_tables() -> dict[str, SortedTable]:
        return _build_main_dashboard(
            read_table(spark, scored_claims, SCORED_CLAIMS, single_pass=True)
        )

    return _publish_tables(spark, output, [scored_claims], build_tables)


def republish_dashboards(
    spark: SparkSession,
    claims: str,
    submissions: str,
    output: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the claims dashboard, then merge in the submissions and republish it to the same paths.

    Each snapshot is scored against its own baseline. Returns every metric's old value, new value and change type.
    """
    claims_df = read_table(spark, claims, CLAIMS)
    submissions_df = read_table(spark, submissions, SUBMISSIONS)

    def publish_snapshot(label: str, df: DataFrame, *input_paths: str) -> DataFrame:
        tables = _publish_tables(
            spark,
            output,
            input_paths,
            lambda: _build_main_dashboard(assess_claims(df, rules)),
        )
        return materialize(
            unpivot_dashboard_tables(tables).selectExpr(
                *_CELL_ID_COLUMNS, f"value AS {label}_value", f"true AS in_{label}"
            )
        )

    old_df, merged_df = run_concurrently(
        spark,
        lambda: publish_snapshot("old", claims_df, claims),
        lambda: stash(
            merge_submissions(
                claims_df.select(
                    "claim_id", *SCORING_INPUT_COLUMNS, "claim_date", LABEL
                ),
                submissions_df,
            )
        ),
    )
    new_df = publish_snapshot("new", merged_df, claims, submissions)
    change_type_expr = """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN old_value <=> new_value THEN 'same' ELSE 'changed' END AS change_type"""
    return old_df.join(new_df, _CELL_ID_COLUMNS, "full").selectExpr(
        *_CELL_ID_COLUMNS, "old_value", "new_value", change_type_expr
    )


def export_bi_dashboards(
    spark: SparkSession, screened_claims: str, output: str
) -> Tables:
    """Publish the BI tables for screened claims. They share the main tables' names, so they need a separate directory."""
    specs = {
        MONTHLY_TABLE: summaries.bi_monthly_volumes(),
        PROVIDER_TABLE: summaries.bi_provider_risk(),
        CATEGORY_TABLE: summaries.bi_category_anomalies(),
    }

    def build_tables() -> dict[str, SortedTable]:
        return _build_sorted_summaries(
            read_table(spark, screened_claims, SCREENED_CLAIMS, single_pass=True), specs
        )

    return _publish_tables(spark, output, [screened_claims], build_tables)


def profile_claims(spark: SparkSession, processed_claims: str, output: str) -> Tables:
    """Profile a processed extract in three scans: summaries, correlations and amount distributions."""

    def build_tables() -> dict[str, SortedTable]:
        claims_df = read_table(spark, processed_claims, PROCESSED_CLAIMS)
        specs = {
            "providers": summaries.provider_profile(),
            "months": summaries.monthly_profile(),
        }
        aggregates, correlations, charts = run_concurrently(
            spark,
            lambda: compute_summaries(claims_df, specs),
            lambda: materialize(distributions.correlation_matrix(claims_df)),
            lambda: _build_amount_charts(
                distributions.count_by_amount(claims_df, *summaries.CATEGORY_KEYS)
            ),
        )
        return {
            "provider_summary": SortedTable(
                aggregates["providers"], [desc("claim_count"), *summaries.PROVIDER_KEYS]
            ),
            "eda_monthly_summary": SortedTable(
                aggregates["months"], summaries.MONTH_KEYS
            ),
            "correlation_matrix": SortedTable(correlations),
        } | charts

    return _publish_tables(spark, output, [processed_claims], build_tables)


def overview_report(spark: SparkSession, claims: str, output: str) -> Tables:
    """Publish a table for each of the five overview charts, and a ``summary`` of their reference lines.

    Scored claims need one scan. Unscored claims first need three column-pruned scans to fit a baseline.
    """
    return _publish_tables(
        spark,
        output,
        [claims],
        lambda: _build_overview_charts(LabelledClaims(spark, claims)),
    )


def unpivot_dashboard_tables(tables: Tables) -> DataFrame:
    """Unpivot the dashboard tables to long format, with one ``value`` per table, row and numeric column."""

    def unpivot_table(name: str) -> DataFrame:
        row_key, sub_key = _ROW_KEYS_BY_TABLE[name]
        measure_exprs = (
            f"double({column})"
            for column in tables[name].drop(row_key, sub_key).columns
        )
        keyed_df = tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"string({row_key}) AS row_key",
            f"{sub_key} AS sub_key",
            *measure_exprs,
        )
        return keyed_df.unpivot(_CELL_ID_COLUMNS[:-1], None, "measure", "value")

    return reduce(DataFrame.union, map(unpivot_table, tables))


def _publish_tables(
    spark: SparkSession,
    output: str,
    input_paths: Sequence[str],
    build_tables: Callable[[], dict[str, SortedTable]],
) -> Tables:
    with open_output_version(spark, output, *input_paths) as version:
        write_tables(spark, version, tables := build_tables())
    return read_published_tables(spark, version, tables)


def _build_main_dashboard(scored_df: DataFrame) -> dict[str, SortedTable]:
    specs = {
        MONTHLY_TABLE: summaries.monthly_claim_volumes(),
        PROVIDER_TABLE: summaries.provider_risk_scores(),
        CATEGORY_TABLE: summaries.anomaly_rates_by_category(),
    }
    return _build_sorted_summaries(scored_df, specs)


def _build_amount_charts(amount_counts: DataFrame) -> dict[str, SortedTable]:
    amount_range, box_stats = run_concurrently(
        amount_counts.sparkSession,
        lambda: AmountRange.of(amount_counts),
        lambda: distributions.amount_box_stats(amount_counts),
    )
    return {
        "amount_histogram": SortedTable(
            distributions.amount_histogram(
                amount_counts, distributions.PROFILE_BINS, amount_range
            ),
            ["bin"],
        ),
        "amount_density": SortedTable(
            distributions.amount_density(amount_counts, known=amount_range), ["point"]
        ),
        "amount_box_stats": SortedTable(box_stats, summaries.CATEGORY_KEYS),
    }


def _build_overview_charts(source: LabelledClaims) -> dict[str, SortedTable]:
    baseline = source.baseline()
    specs = {
        "amounts": summaries.claim_counts("claim_amount"),
        "scores": summaries.claim_counts("risk_score"),
        "categories": summaries.category_fraud_rates(),
        "months": summaries.monthly_claim_counts(),
        "providers": summaries.provider_mean_scores(),
    }
    claims_df = repartition_if_needed(source.rows)
    aggregates = compute_summaries(
        claims_df if source.has_scores else baseline.assess(claims_df), specs
    )
    amount_counts = aggregates["amounts"]
    threshold = baseline.scale.threshold
    amount_range, (claim_count,) = run_concurrently(
        amount_counts.sparkSession,
        lambda: AmountRange.of(amount_counts),
        amount_counts.agg(F.sum("claim_count")).first,
    )
    markers = [(claim_count or 0, amount_range.mean, threshold)]
    fraud_pct_df = aggregates["categories"].selectExpr(
        "provider_category", "100 * fraud_rate AS fraud_pct"
    )
    return {
        "amount_histogram": SortedTable(
            distributions.amount_histogram(amount_counts, known=amount_range), ["bin"]
        ),
        "fraud_by_category": SortedTable(
            fraud_pct_df, [desc("fraud_pct"), "provider_category"]
        ),
        "monthly_volume": SortedTable(aggregates["months"], summaries.MONTH_KEYS),
        "top_providers": SortedTable(
            rank_providers_by_mean_score(aggregates["providers"])
        ),
        "risk_score_histogram": SortedTable(
            distributions.risk_score_histogram(aggregates["scores"], threshold), ["bin"]
        ),
        "summary": SortedTable(
            create_literal_df(
                amount_counts.sparkSession, markers, _CHART_MARKERS_SCHEMA
            )
        ),
    }


def _build_sorted_summaries(
    claims: DataFrame, specs: Mapping[str, SummarySpec]
) -> dict[str, SortedTable]:
    return {
        name: SortedTable(df, specs[name].keys)
        for name, df in compute_summaries(claims, specs).items()
    }
