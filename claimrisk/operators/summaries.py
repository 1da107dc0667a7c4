"""Aggregate claims by month, provider and category for the dashboards.

There are three groups of summaries. The main group aggregates scored claims and is rounded for
display. The BI and profiling groups aggregate external extracts as is: rows are not deduplicated,
and a row with a null id contributes to sums and means but not to the claim count.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, desc, grouping, lit, when

from claimrisk.distributed.scratch import materialize
from claimrisk.distributed.windows import with_global_row_number
from claimrisk.functions.dates import month_start, format_month
from claimrisk.functions.hundredths import exact_mean, exact_sum, rounded_mean
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag, rounded_ratio
from claimrisk.schemas import LABEL

MONTH_KEYS = ("month",)
PROVIDER_KEYS = ("provider_id", "provider_category")
CATEGORY_KEYS = ("provider_category",)

UPCODING_SCORE_THRESHOLD = 0.25


@dataclass(frozen=True)
class SummarySpec:
    """An aggregation grouped by ``keys``. Claims with a null key are excluded unless ``with_nulls`` is set.

    ``month`` may be used as a key: it is the first day of ``claim_date``'s month, or a ``yyyy-MM`` string.
    """

    keys: tuple[str, ...]
    measures: dict[str, Column]
    month_as_text: bool = False
    with_nulls: bool = False

    def of(self, claims: DataFrame) -> DataFrame:
        """Compute the summary table for ``claims``."""
        groups = (
            _with_month(claims, self.keys).where(self.counted()).groupBy(*self.keys)
        )
        return self.present(groups.agg(*self.aggregates()))

    def counted(self) -> Column:
        """Return the row filter, which excludes null keys unless ``with_nulls`` is set."""
        return lit(True) if self.with_nulls else present(*self.keys)

    def aggregates(self, prefix: str = "") -> list[Column]:
        """Return the aggregate expressions, each aliased as ``prefix`` plus the measure name."""
        return [measure.alias(prefix + name) for name, measure in self.measures.items()]

    def present(self, aggregated: DataFrame, prefix: str = "") -> DataFrame:
        """Select and format the output columns from rows that contain the keys and ``aggregates``."""
        table = aggregated.selectExpr(
            *self.keys, *(f"{prefix}{name} AS {name}" for name in self.measures)
        )
        return (
            table.withColumn("month", format_month("month"))
            if self.month_as_text
            else table
        )


def compute_summaries(
    claims: DataFrame, specs: Mapping[str, SummarySpec]
) -> dict[str, DataFrame]:
    """Compute summaries with different keys in a single scan, using grouping sets."""
    keys = list(dict.fromkeys(key for spec in specs.values() for key in spec.keys))
    groups = _with_month(claims, keys).groupingSets(
        [spec.keys for spec in specs.values()], *keys
    )
    aggregates = [
        column for name, spec in specs.items() for column in spec.aggregates(f"{name}_")
    ]
    aggregated = materialize(
        groups.agg(F.grouping_id().alias("rolled_up"), *aggregates)
    )
    tables = {}
    for name, spec in specs.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in spec.keys
        )
        rows = aggregated.where(col("rolled_up") == grouping_id).where(spec.counted())
        tables[name] = spec.present(rows, f"{name}_")
    return tables


def monthly_claim_volumes() -> SummarySpec:
    """Summarise scored claims by month: total and flagged counts and amounts, and the flag rate."""
    amount = col("claim_amount")
    measures = {
        "total_claims": count("*"),
        "flagged_claims": F.sum("high_risk"),
        "flag_rate": _rounded_flag_rate("high_risk"),
        "total_amount": exact_sum(amount),
        "flagged_amount": exact_sum(amount, where=col("high_risk") == 1),
    }
    return SummarySpec(MONTH_KEYS, measures, month_as_text=True)


def provider_risk_scores() -> SummarySpec:
    """Summarise scored claims by provider and category: counts, mean risk score and high-risk rate."""
    measures = {
        "total_claims": count("*"),
        "avg_risk_score": rounded_mean(col("risk_score")),
        "high_risk_count": F.sum("high_risk"),
        "high_risk_rate": _rounded_flag_rate("high_risk"),
    }
    return SummarySpec(PROVIDER_KEYS, measures)


def anomaly_rates_by_category() -> SummarySpec:
    """Summarise scored claims by category: count, fraud rate, mean amount and high-amount rate."""
    measures = {
        "total_claims": count("*"),
        "fraud_rate": _rounded_flag_rate(LABEL),
        "avg_claim_amount": rounded_mean(col("claim_amount")),
        "high_amount_flag_rate": _rounded_flag_rate("high_amount_flag"),
    }
    return SummarySpec(CATEGORY_KEYS, measures)


def bi_monthly_volumes(flag_col: str = "flagged_high_risk") -> SummarySpec:
    """Summarise screened claims by month: count, total amount and flag rate."""
    measures = {
        "total_claims": count("claim_id"),
        "total_claim_amount": exact_sum(col("claim_amount")),
        "flagged_rate": avg(flag_col),
    }
    return SummarySpec(MONTH_KEYS, measures)


def bi_provider_risk(flag_col: str = "flagged_high_risk") -> SummarySpec:
    """Summarise screened claims by provider and category: count, mean screening score and flag rate."""
    measures = {
        "provider_claims": count("claim_id"),
        "avg_risk_score": avg("risk_score"),
        "high_risk_share": avg(flag_col),
    }
    return SummarySpec(PROVIDER_KEYS, measures)


def bi_category_anomalies(
    score_col: str = "upcoding_score", threshold: float = UPCODING_SCORE_THRESHOLD
) -> SummarySpec:
    """Summarise screened claims by category, including the share with a score strictly above ``threshold``."""
    measures = {
        "claim_count": count("claim_id"),
        "anomaly_rate": avg(as_flag(col(score_col) > threshold)),
        "average_claim_amount": exact_mean(col("claim_amount")),
    }
    return SummarySpec(CATEGORY_KEYS, measures)


def monthly_profile(flag_col: str = "is_flagged") -> SummarySpec:
    """Summarise a processed extract by month: claim count, total amount and flag rate."""
    measures = {
        "claim_count": count("claim_id"),
        "total_amount": exact_sum(col("claim_amount")),
        "flagged_rate": avg(flag_col),
    }
    return SummarySpec(MONTH_KEYS, measures)


def provider_profile(flag_col: str = "is_flagged") -> SummarySpec:
    """Summarise a processed extract by provider and category: claim count, mean amount and flag rate."""
    measures = {
        "claim_count": count("claim_id"),
        "avg_claim_amount": exact_mean(col("claim_amount")),
        "flagged_rate": avg(flag_col),
    }
    return SummarySpec(PROVIDER_KEYS, measures)


def monthly_claim_counts() -> SummarySpec:
    """Count rows per month."""
    return SummarySpec(MONTH_KEYS, {"claim_count": count("*")}, month_as_text=True)


def claim_counts(key: str) -> SummarySpec:
    """Count rows per value of ``key``, including null."""
    return SummarySpec((key,), {"claim_count": count("*")}, with_nulls=True)


def provider_mean_scores() -> SummarySpec:
    """Summarise each provider's unrounded mean risk score across all its categories."""
    return SummarySpec(
        ("provider_id",), {"avg_risk_score": exact_mean(col("risk_score"))}
    )


def category_fraud_rates() -> SummarySpec:
    """Summarise the share of claims labelled as fraud in each category."""
    return SummarySpec(CATEGORY_KEYS, {"fraud_rate": avg(LABEL)})


def rank_categories_by_fraud_rate(claims: DataFrame) -> DataFrame:
    """Rank categories by descending fraud rate, starting at 1 and breaking ties by name."""
    order_by = [desc("fraud_rate"), "provider_category"]
    ranked = with_global_row_number(
        category_fraud_rates().of(claims), order_by, "rate_rank"
    )
    return ranked.withColumn("rate_rank", col("rate_rank").cast("int"))


def compute_drilldown_totals(scored: DataFrame) -> DataFrame:
    """Compute a cube of total and flagged counts and amounts over month, category and region.

    ``grouped_by`` names the grouping set, which distinguishes a subtotal from a group with a null key.
    Claims are pre-aggregated, so the cube expands the aggregated rows rather than every claim.
    """
    dimensions = ("month", "provider_category", "region")
    amount = col("claim_amount")
    preaggregated = (
        _with_month(scored, dimensions)
        .groupBy(*dimensions, "high_risk")
        .agg(count("*").alias("claims"), exact_sum(amount).alias("claim_amount"))
        .withColumn("month", format_month("month"))
    )
    grouping_set = concat_ws(
        "+", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    totals = preaggregated.cube(*dimensions).agg(
        when(grouping_set == "", "total").otherwise(grouping_set).alias("grouped_by"),
        F.sum("claims").alias("total_claims"),
        F.sum(col("claims") * col("high_risk")).alias("flagged_claims"),
        exact_sum(amount).alias("total_amount"),
        exact_sum(amount, where=col("high_risk") == 1).alias("flagged_amount"),
    )
    return totals.select("grouped_by", *totals.drop("grouped_by").columns)


def _rounded_flag_rate(flag_col: str) -> Column:
    return rounded_ratio(F.sum(flag_col), count(flag_col), 4)


def _with_month(claims: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    return (
        claims.withColumn("month", month_start("claim_date"))
        if "month" in keys
        else claims
    )
