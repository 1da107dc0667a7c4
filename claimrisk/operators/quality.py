"""Data quality checks run before scoring: row-level checks and validation against the provider registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import stash
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import safe_ratio, total
from claimrisk.schemas import CLAIMS


def with_provider_category(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the registry's category to claims that lack the column. It is null for unlisted providers.

    A registry too large to broadcast requires a shuffle, so the result is stored to avoid repeating it in later passes.
    """
    registry = Lookup.of_stored(providers, "provider_id")
    with_category = registry.attach(claims)
    return with_category if registry.is_small else stash(with_category)


def find_category_mismatches(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider and claimed category that fails registry validation, with the reason."""
    validated = _validate_against_registry(
        claims.where(present("provider_id", "provider_category")), providers
    )
    return validated.where(present("problem"))


def build_quality_report(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per check, including passing checks, with the count and fraction of claims that fail it."""
    row_checks = {f"missing_{name}": f"{name} IS NULL" for name in CLAIMS.names} | {
        "amount_not_positive": "claim_amount <= 0",
        "count_below_one": "submission_count < 1",
    }
    row_failures = claims.selectExpr(
        "count(*) AS claims",
        *(f"count_if({condition}) AS {name}" for name, condition in row_checks.items()),
    )
    claim_count = col("claim_count")
    failure_reason = col("problem")
    registry_failures = _validate_against_registry(claims, providers).agg(
        total(claim_count).alias("claims"),
        total(claim_count, where=failure_reason == "unlisted").alias(
            "unlisted_provider"
        ),
        total(claim_count, where=failure_reason == "different").alias(
            "category_mismatch"
        ),
    )
    row_results, registry_results = (
        failures.unpivot("claims", None, "check_name", "failed_claims")
        for failures in (row_failures, registry_failures)
    )
    failure_rate = safe_ratio(col("failed_claims"), col("claims"))
    return row_results.union(registry_results).select(
        "check_name", "failed_claims", failure_rate.alias("failed_share")
    )


def _validate_against_registry(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compare claimed categories with the registry, aggregating first so high-volume providers don't skew the join."""
    claim_counts = claims.groupBy(
        "provider_id", col("provider_category").alias("claimed_category")
    ).agg(count("*").alias("claim_count"))
    registry = providers.selectExpr(
        "provider_id", "provider_category AS listed_category", "true AS listed"
    )
    failure_reason = (
        when(col("provider_id").isNull(), None)
        .when(col("listed").isNull(), "unlisted")
        .when(col("listed_category").isNull(), "no_category")
        .when(col("listed_category") != col("claimed_category"), "different")
    )
    return claim_counts.join(registry, "provider_id", "left").select(
        "provider_id",
        "claimed_category",
        "listed_category",
        failure_reason.alias("problem"),
        "claim_count",
    )
