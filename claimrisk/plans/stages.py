"""The end-to-end pipeline, from unlabelled claims to model, evaluation and dashboards.

Stages exchange data only through their Parquet outputs. A stage is up to date once it has
committed an output built from the current versions of its inputs. A restart therefore skips
up-to-date stages, and rerunning a stage invalidates everything downstream of it.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.plans import reporting, scoring, training
from claimrisk.plans.publishing import run_if_stale
from claimrisk.schemas import LABEL
from claimrisk.sources.tables import open_table


class Stage(NamedTuple):
    """A job and the names of its dependencies: the pipeline's two inputs, or upstream stages."""

    job: Callable[..., object]
    reads: tuple[str, ...]


# Each stage writes to a subdirectory of the pipeline output that is named after the stage.
STAGES = {
    "labelled_claims": Stage(scoring.label_claims, ("new_claims", "providers")),
    "scored_claims": Stage(scoring.score_claims, ("labelled_claims",)),
    "model": Stage(training.train_and_validate, ("scored_claims",)),
    "evaluation": Stage(training.evaluate_model, ("model", "scored_claims")),
    "dashboards": Stage(reporting.export_dashboards, ("scored_claims",)),
    "charts": Stage(reporting.overview_report, ("scored_claims",)),
}

# SQL expressions for the run's summary metrics, keyed by the output table they are computed from.
_STAGE_METRIC_EXPRS = {
    "labelled_claims": (
        "count(*) AS labelled_claims",
        f"count_if({LABEL} = 1) AS fraud_claims",
    ),
    "scored_claims": (
        "count(*) AS scored_claims",
        "count_if(high_risk = 1) AS flagged_claims",
    ),
    "evaluation/summary": ("bigint(n_test)", "bigint(n_fraud_test)", "double(roc_auc)"),
    f"dashboards/{reporting.MONTHLY_TABLE}": ("count(*) AS monthly_rows",),
    f"dashboards/{reporting.PROVIDER_TABLE}": ("count(*) AS provider_rows",),
    f"dashboards/{reporting.CATEGORY_TABLE}": ("count(*) AS category_rows",),
}


def run_all_stages(
    spark: SparkSession, new_claims: str, providers: str, output: str
) -> DataFrame:
    """Run every stage that is not up to date, and return one row of metrics from the stage outputs."""

    def run_stale_stages(*names: str) -> None:
        for name in names:
            run_if_stale(
                STAGES[name].job,
                spark,
                *_resolve_stage_paths(name, new_claims, providers, output),
            )

    run_stale_stages("labelled_claims", "scored_claims")
    branches = (("model", "evaluation"), ("dashboards",), ("charts",))
    run_concurrently(
        spark, *(partial(run_stale_stages, *branch) for branch in branches)
    )
    return summarize_stage_outputs(spark, output)


def run_stage(
    spark: SparkSession, stage: str, new_claims: str, providers: str, output: str
) -> object:
    """Run one stage on the existing upstream outputs, even if it is up to date."""
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    return STAGES[stage].job(
        spark, *_resolve_stage_paths(stage, new_claims, providers, output)
    )


def summarize_stage_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of metrics computed from the output files of a completed run."""
    tables = run_concurrently(
        spark,
        *(
            partial(open_table, spark, f"{output}/{table}")
            for table in _STAGE_METRIC_EXPRS
        ),
    )
    metric_dfs = (
        table.selectExpr(*exprs)
        for table, exprs in zip(tables, _STAGE_METRIC_EXPRS.values(), strict=True)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined_df.agg(
        *(F.max(metric).alias(metric) for metric in combined_df.columns)
    )


def _resolve_stage_paths(
    stage: str, new_claims: str, providers: str, output: str
) -> list[str]:
    source_paths = {"new_claims": new_claims, "providers": providers}
    return [
        source_paths.get(name, f"{output}/{name}")
        for name in (*STAGES[stage].reads, stage)
    ]
