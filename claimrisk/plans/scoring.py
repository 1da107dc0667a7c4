"""Jobs that label claims, score them and route them to review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.operators import labels, scoring
from claimrisk.operators.review import (
    build_deep_review_queue,
    summarize_review_workload,
)
from claimrisk.operators.scoring import DEFAULT_RULES, ScoringRules
from claimrisk.plans.artifacts import load_baseline, save_baseline
from claimrisk.plans.exchange import date_sort_keys, load_and_quarantine_lines
from claimrisk.plans.inputs import read_new_claims
from claimrisk.plans.publishing import open_output_version, report, write_parquet
from claimrisk.schemas import CLAIMS, CSV_LINES, SCORED_CLAIMS
from claimrisk.sources.csv_files import write_csv
from claimrisk.sources.csv_lines import read_lines
from claimrisk.sources.tables import read_table, repartition_if_needed
from claimrisk.sources.versions import Version, resolve


def label_claims(
    spark: SparkSession,
    new_claims: str,
    providers: str,
    output: str,
    fraud_rate: float = labels.FRAUD_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label new claims by rule, add fraud labels to reach ``fraud_rate`` and write ``labelled_claims.csv`` in date order."""
    with open_output_version(spark, output, new_claims, providers) as version:
        labelled_df = labels.label_claims(
            read_new_claims(spark, new_claims, providers), fraud_rate, seed
        )
        written_df, _, summary_row = run_concurrently(
            spark,
            lambda: write_parquet(labelled_df, version.path),
            lambda: write_csv(
                labelled_df.select(*CLAIMS.names),
                version.stage_csv("labelled_claims"),
                date_sort_keys(),
            ),
            labels.summarize_labels(labelled_df).first,
        )
        report(version, summary_row.asDict())
    return written_df


def score_claims(
    spark: SparkSession, claims: str, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Fit a baseline on the claims, score them, flag the riskiest and write all 19 columns to ``scored_claims.csv``.

    Downstream jobs read the same rows from ``output`` as Parquet, along with the rules and the baseline.
    """
    with open_output_version(spark, output, claims) as version:
        return _score_and_write_claims(
            read_table(spark, claims, CLAIMS), rules, version, version.path
        )


def score_csv_files(
    spark: SparkSession, files: str, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score a directory of claim CSV files as one table, writing invalid lines to ``quarantine``."""
    with open_output_version(spark, output, files) as version:
        return _score_lines(read_lines(spark, resolve(spark, files)), rules, version)


def score_csv_lines(
    spark: SparkSession, lines: str, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score claims from a landing table of raw CSV lines."""
    with open_output_version(spark, output, lines) as version:
        return _score_lines(read_table(spark, lines, CSV_LINES), rules, version)


def freeze_baseline(
    spark: SparkSession, claims: str, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Fit and save a baseline from audited claims, so that later claims use the same statistics and threshold."""
    with open_output_version(spark, output, claims) as version:
        baseline, score_counts = scoring.fit_baseline_and_count_scores(
            read_table(spark, claims, CLAIMS), rules=rules
        )
        save_baseline(spark, baseline, version)
    return summarize_review_workload(score_counts, baseline.scale.threshold)


def score_new_claims(
    spark: SparkSession, baseline: str, new_claims: str, providers: str, output: str
) -> DataFrame:
    """Score new claims against a saved baseline and write them as Parquet."""
    with open_output_version(spark, output, baseline, new_claims, providers) as version:
        scored_df = load_baseline(spark, baseline).score(
            read_new_claims(spark, new_claims, providers)
        )
        return write_parquet(scored_df, version.path)


def route_claims(
    spark: SparkSession, claims: str, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Write flagged claims to the ``deep_review`` queue and all others to ``light_triage``."""
    with open_output_version(spark, output, claims) as version:
        assessed_df = scoring.assess_claims(read_table(spark, claims, CLAIMS), rules)
        unflagged_df = assessed_df.where(col("high_risk") == 0).select(
            *CLAIMS.names, "risk_score"
        )
        review_queue, _ = run_concurrently(
            spark,
            lambda: write_parquet(
                build_deep_review_queue(assessed_df), version / "deep_review"
            ),
            lambda: write_parquet(unflagged_df, version / "light_triage"),
        )
    return review_queue


def _score_lines(lines: DataFrame, rules: ScoringRules, version: Version) -> DataFrame:
    return _score_and_write_claims(
        load_and_quarantine_lines(lines, version, "file_name"),
        rules,
        version,
        version / "scored_claims",
    )


def _score_and_write_claims(
    claims: DataFrame, rules: ScoringRules, version: Version, parquet_path: str
) -> DataFrame:
    """Score the claims, write them as CSV and Parquet, and return the table at ``parquet_path``."""
    spark = claims.sparkSession
    baseline, score_counts = scoring.fit_baseline_and_count_scores(claims, rules=rules)
    scored_df = baseline.score(repartition_if_needed(claims))

    def export_csv(df: DataFrame) -> DataFrame:
        write_csv(df.select(*SCORED_CLAIMS.names), version.stage_csv("scored_claims"))
        return df

    def write_outputs() -> DataFrame:
        # Recomputing the scores costs no more than reading them back, unless the lookup joins need a shuffle.
        if (
            baseline.peers.volumes.counts.is_small
            and baseline.peers.categories.is_small
        ):
            return run_concurrently(
                spark,
                lambda: write_parquet(scored_df, parquet_path),
                lambda: export_csv(scored_df),
            )[0]
        return export_csv(write_parquet(scored_df, parquet_path))

    summary_df = summarize_review_workload(score_counts, baseline.scale.threshold)
    written_df, _, summary_row = run_concurrently(
        spark,
        write_outputs,
        lambda: save_baseline(spark, baseline, version),
        summary_df.first,
    )
    report(version, summary_row.asDict())
    return written_df
