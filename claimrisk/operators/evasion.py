"""Adversarial drift detection: providers that adjust their billing to stay just under rule thresholds."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    struct,
    when,
)

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag
from claimrisk.operators.indicators import (
    HIGH_AMOUNT_MULTIPLE,
    exceeds_category_mean,
    build_category_lookup,
)
from claimrisk.operators.repeats import (
    NEAR_REPEAT_DAYS,
    REPEAT_DAYS,
    SERIES,
    SERIES_ORDER,
    with_previous_claim,
)

NEAR_LIMIT_MULTIPLE = 2.0

# Prior strength: each provider's history is smoothed with this many pseudo-claims at the peer rate.
_PRIOR_CLAIMS = 200
_COUNT_COLUMNS = ("old_claims", "old_hits", "new_claims", "new_hits")


def evasion_tactic_conditions() -> dict[str, Column]:
    """Return a condition per evasion tactic, evaluated on claims with previous-claim and category columns."""
    under_limit = ~exceeds_category_mean(HIGH_AMOUNT_MULTIPLE)
    same_visit = expr("days_since = 0 AND provider_id = previous_provider_id")
    limit = col("cat_mean") * HIGH_AMOUNT_MULTIPLE
    amount = col("claim_amount")
    previous_amount = col("previous_claim_amount")
    combined_over_limit = (
        under_limit & (previous_amount <= limit) & (amount + previous_amount > limit)
    )
    return {
        "amount_just_under_limit": exceeds_category_mean(NEAR_LIMIT_MULTIPLE)
        & under_limit,
        "amount_split_over_claims": same_visit & combined_over_limit,
        "repeat_just_outside_window": col("days_since").between(
            REPEAT_DAYS + 1, NEAR_REPEAT_DAYS
        ),
        "rebilled_under_new_id": same_visit & (amount == previous_amount),
    }


def rule_evasion(
    history: DataFrame, recent: DataFrame, false_alarm_rate: float = 0.05
) -> DataFrame:
    """Test each provider with recent claims for a significant increase in its use of each tactic.

    A provider is compared with its own history, scaled by the change among all other providers, so
    a market-wide price rise flags no one. A provider without history is compared with its peers.
    ``suspected`` uses a Bonferroni correction, so the chance of any false alarm in the run is about
    ``false_alarm_rate``, regardless of the number of providers.
    """
    counts = materialize(_count_tactic_usage(history, recent))
    market_totals = counts.groupBy("tactic").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    )
    active = counts.where("new_claims > 0")
    market, num_tests = run_concurrently(
        counts.sparkSession, lambda: Lookup.of(market_totals, "tactic"), active.count
    )
    critical_z = -NormalDist().inv_cdf(false_alarm_rate / max(num_tests, 1))

    adjusted = market.attach(active).withColumns(
        {
            "padded_hits": col("old_hits") + _peer_rate("old") * _PRIOR_CLAIMS,
            "old_exposure": col("old_claims") + _PRIOR_CLAIMS,
            "new_exposure": col("new_claims") * _peer_rate("new") / _peer_rate("old"),
        }
    )
    shifts = adjusted.select(
        "provider_id",
        "tactic",
        *_COUNT_COLUMNS,
        expr("padded_hits / old_exposure * new_exposure").alias("expected_hits"),
        _rate_shift_zscore().alias("shift_zscore"),
    )
    return shifts.withColumn("suspected", as_flag(col("shift_zscore") > critical_z))


def _count_tactic_usage(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Count claims and tactic hits per provider in each period.

    The periods are unioned before looking up each previous claim, and both use the amount limits
    derived from ``history``.
    """
    columns = (
        *SERIES,
        *SERIES_ORDER,
        "provider_id",
        "provider_category",
        "claim_amount",
    )
    claims = history.selectExpr(*columns, "false AS is_new").union(
        recent.selectExpr(*columns, "true")
    )
    enriched = build_category_lookup(history).attach(
        with_previous_claim(claims, also=["provider_id", "claim_amount"])
    )
    tactics = evasion_tactic_conditions()
    return (
        enriched.where(present("provider_id"))
        .groupBy("provider_id")
        .agg(
            *_count_per_period(lit(True), "claims"),
            *(
                struct(*_count_per_period(condition, "hits")).alias(tactic)
                for tactic, condition in tactics.items()
            ),
        )
        .unpivot(
            ["provider_id", "old_claims", "new_claims"], list(tactics), "tactic", "hits"
        )
        .select("provider_id", "tactic", "old_claims", "new_claims", "hits.*")
    )


def _count_per_period(condition: Column, name: str) -> list[Column]:
    is_new = col("is_new")
    return [
        count_if(condition & ~is_new).alias(f"old_{name}"),
        count_if(condition & is_new).alias(f"new_{name}"),
    ]


def _peer_rate(period: str) -> Column:
    """Return the tactic's usage rate among all other providers, smoothed so that it is never zero."""
    return expr(
        f"(all_{period}_hits - {period}_hits + 0.5D) / (all_{period}_claims - {period}_claims + 1)"
    )


def _rate_shift_zscore() -> Column:
    """Return the signed root of the likelihood-ratio statistic for equality of two Poisson rates."""
    pooled_rate = expr("(padded_hits + new_hits) / (old_exposure + new_exposure)")

    def llr_term(hits_col: str, exposure_col: str) -> Column:
        observed = col(hits_col)
        return when(
            observed > 0, observed * log(observed / (pooled_rate * col(exposure_col)))
        ).otherwise(0.0)

    deviance = (
        llr_term("padded_hits", "old_exposure") + llr_term("new_hits", "new_exposure")
    ) * 2
    return signum(col("new_hits") - pooled_rate * col("new_exposure")) * sqrt(
        greatest(deviance, lit(0.0))
    )
