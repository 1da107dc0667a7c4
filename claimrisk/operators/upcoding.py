"""Detect upcoding: billing far above the typical amount for the provider category."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize, stash
from claimrisk.distributed.windows import group_sum, over_slices, running_sum
from claimrisk.functions.hundredths import exact_sum, to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag
from claimrisk.operators.indicators import (
    HIGH_AMOUNT_MULTIPLE,
    UPCODING_MULTIPLE,
    exceeds_category_mean,
    amount_zscore,
    high_amount_flag,
    with_category_stats,
)

AMOUNTS_PER_BLOCK = 100_000

# Floor on the standard deviation of peer log prices. Without it, a cent above a flat fee gives an extreme z-score.
_MIN_SPREAD = 0.01


def with_high_amount_flag(
    claims: DataFrame, multiple: float = HIGH_AMOUNT_MULTIPLE
) -> DataFrame:
    """Add the category statistics and ``high_amount_flag``, for reports that do not need a risk score."""
    return with_category_stats(claims).withColumn(
        "high_amount_flag", high_amount_flag(multiple)
    )


def find_upcoding_suspects(
    claims: DataFrame, multiple: float = HIGH_AMOUNT_MULTIPLE
) -> DataFrame:
    """Return claims strictly above ``multiple`` times their category mean, with the excess over that mean."""
    return (
        with_category_stats(claims)
        .where(exceeds_category_mean(multiple))
        .select(
            "claim_id",
            "provider_id",
            "provider_category",
            "claim_amount",
            "cat_mean",
            (col("claim_amount") - col("cat_mean")).alias("excess_amount"),
            amount_zscore().alias("amount_zscore"),
            as_flag(exceeds_category_mean(UPCODING_MULTIPLE)).alias("above_triple"),
        )
    )


def price_index(claims: DataFrame, min_peer_claims: int = 5) -> DataFrame:
    """Compute each provider's typical price as a multiple of what category peers bill for the same drugs.

    This detects a consistent markup that never pushes a single claim over the upcoding threshold.
    Prices are compared on a log scale to limit the effect of outliers, and ``price_zscore`` is the
    difference in standard errors. Only positive amounts with at least ``min_peer_claims`` from
    other providers are compared, so a large provider cannot set its own benchmark.
    """
    service_keys = ["provider_category", "drug_code"]
    amount = col("claim_amount")
    aggregates = {
        "claims": count("*"),
        "logs": F.sum(log(amount)),
        "squares": F.sum(log(amount) ** 2),
    }
    provider_totals = stash(
        claims.where(present("provider_id", *service_keys) & (amount > 0))
        .groupBy("provider_id", *service_keys)
        .agg(
            exact_sum(amount).alias("billed"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
    )
    service_totals = Lookup.of(
        provider_totals.groupBy(*service_keys).agg(
            *(F.sum(name).alias(f"all_{name}") for name in aggregates)
        ),
        *service_keys,
    )
    provider_count = col("claims")
    peer_count, peer_log_sum, peer_log_sum_sq = (
        col(f"all_{name}") - col(name) for name in aggregates
    )
    peer_variance = try_divide(
        peer_log_sum_sq - peer_log_sum * peer_log_sum / peer_count, peer_count - 1
    )
    log_excess = F.sum(col("logs") - provider_count * peer_log_sum / peer_count)
    variance = F.sum(
        greatest(peer_variance, lit(_MIN_SPREAD**2))
        * provider_count
        * (1 + provider_count / peer_count)
    )
    return (
        service_totals.attach(provider_totals)
        .where(peer_count >= min_peer_claims)
        .groupBy("provider_id")
        .agg(
            F.sum(provider_count).alias("compared_claims"),
            exact_sum(col("billed")).alias("billed_amount"),
            exp(log_excess / F.sum(provider_count)).alias("price_index"),
            (log_excess / sqrt(variance)).alias("price_zscore"),
        )
    )


def compute_trimmed_baselines(
    claims: DataFrame,
    multiple: float = HIGH_AMOUNT_MULTIPLE,
    amounts_per_block: int = AMOUNTS_PER_BLOCK,
) -> DataFrame:
    """Compute category means of positive amounts, iteratively trimming those above ``multiple`` times the mean.

    Trimming only removes the largest values, so all rounds can be computed in one descending pass
    over a category's distinct amounts, using cumulative counts and sums. The pass processes one
    block of amounts at a time to bound task memory, and stops once every category has converged.
    """
    if multiple < 1:
        raise ValueError(
            "multiple must be at least 1, or trimming would drop every amount"
        )
    blocks = materialize(_build_amount_blocks(claims, amounts_per_block))
    untrimmed = col("amounts")[0]
    current_blocks = blocks.where(col("block") == 0).withColumns(
        {"untrimmed": untrimmed, "walk": _trimming_state(untrimmed, lit(0), multiple)}
    )
    converged_dfs = []
    while True:
        states = materialize(
            current_blocks.select(
                "provider_category",
                "block",
                "untrimmed",
                _trim_block(multiple).alias("walk"),
            )
        )
        converged_dfs.append(states.where("walk.settled"))
        unconverged = states.where("NOT walk.settled")
        if unconverged.isEmpty():
            break
        current_blocks = unconverged.withColumn("block", col("block") + 1).join(
            blocks, ["provider_category", "block"]
        )
    return reduce(DataFrame.union, converged_dfs).selectExpr(
        "provider_category",
        "untrimmed.kept_count AS amount_count",
        "untrimmed.kept_cents / (100 * untrimmed.kept_count) AS plain_mean",
        "walk.kept_count AS kept_count",
        "walk.kept_cents / (100 * walk.kept_count) AS trimmed_mean",
        "walk.trims AS rounds",
    )


def _build_amount_blocks(claims: DataFrame, amounts_per_block: int) -> DataFrame:
    """Split each category's distinct amounts into descending blocks, with the count and sum at or below each amount."""
    counts = (
        claims.where("provider_category IS NOT NULL AND claim_amount > 0")
        .groupBy("provider_category", to_hundredths(col("claim_amount")).alias("cents"))
        .count()
    )
    cumulative_totals = over_slices(
        counts,
        ["provider_category"],
        ["cents"],
        kept_count=running_sum("count"),
        kept_cents=running_sum(col("cents") * col("count")),
        rung=running_sum(lit(1)),
        rungs=group_sum(lit(1)),
    )
    amounts = sort_array(
        collect_list(struct("cents", "kept_count", "kept_cents")), asc=False
    )
    block_index = expr(f"(rungs - rung) div {amounts_per_block}")
    return cumulative_totals.groupBy(
        "provider_category", block_index.alias("block")
    ).agg(amounts.alias("amounts"))


def _trim_block(multiple: float) -> Column:
    """Fold a block into the trimming state, skipping amounts above the cutoff; the first retained amount sets the next mean."""

    def update_state(state: Column, amount: Column) -> Column:
        is_trimmed = (
            amount["cents"] * state["kept_count"] > state["kept_cents"] * multiple
        )
        return when(state["settled"] | is_trimmed, state).otherwise(
            _trimming_state(amount, state["trims"], multiple)
        )

    return aggregate("amounts", "walk", update_state)


def _trimming_state(max_amount: Column, rounds: Column, multiple: float) -> Column:
    """Build the state with ``max_amount`` as the largest retained amount: converged, or needing another round."""
    needs_trim = (
        max_amount["cents"] * max_amount["kept_count"]
        > max_amount["kept_cents"] * multiple
    )
    return struct(
        max_amount["kept_count"].alias("kept_count"),
        max_amount["kept_cents"].alias("kept_cents"),
        (rounds + as_flag(needs_trim)).alias("trims"),
        (~needs_trim).alias("settled"),
    )
