"""Provider-level analysis: claim volume, risk and shared-patient networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    months_between,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from claimrisk.distributed.components import connected_components
from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.distributed.windows import group_sum, over_slices, running_sum
from claimrisk.functions.dates import month_start, format_month
from claimrisk.functions.hundredths import exact_sum
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import number, safe_ratio, total, integer_quantiles
from claimrisk.operators.indicators import (
    PeerStatistics,
    ProviderVolumes,
    duplicate_flag,
    high_amount_flag,
)
from claimrisk.operators.repeats import SERIES, SERIES_ORDER, with_previous_claim
from claimrisk.operators.scoring import DEFAULT_RULES, ScoringRules, assess_with_repeats
from claimrisk.operators.summaries import provider_mean_scores

_TOLERANCE = 1e-9


def find_volume_outliers(volumes: ProviderVolumes, quantile: float = 0.9) -> DataFrame:
    """Return the providers at or above an exact quantile of claim volume, including ties."""
    volume = col("provider_volume")
    # The frequency table stays small: n claims yield fewer than sqrt(2n) distinct volumes.
    frequencies = volumes.counts.rows.groupBy(volume).count()
    cutoff = number(
        frequencies.agg(integer_quantiles(volume, [quantile], col("count"))[0]).first()[
            0
        ]
    )
    return volumes.counts.rows.where(volume >= cutoff).withColumns(
        {"volume_cutoff": cutoff, "provider_volume_zscore": volumes.zscore()}
    )


def count_anomalies(claims: DataFrame) -> DataFrame:
    """Count resubmitted claims, upcoded claims and providers that are volume outliers."""
    peer_stats = PeerStatistics.of(claims)
    claim_anomalies = (
        peer_stats.categories.attach(claims)
        .agg(
            F.count("*").alias("claims"),
            total(duplicate_flag()).alias("duplicate_submissions"),
            total(high_amount_flag()).alias("upcoding"),
        )
        .unpivot("claims", None, "anomaly", "anomaly_count")
        .selectExpr(
            "anomaly",
            "anomaly_count",
            "try_divide(100 * anomaly_count, claims) AS pct_of_claims",
        )
    )
    provider_anomalies = find_volume_outliers(peer_stats.volumes).selectExpr(
        "'provider_volume_outliers' AS anomaly", "count(*) AS anomaly_count"
    )
    return claim_anomalies.unionByName(provider_anomalies, allowMissingColumns=True)


def get_top_risky_providers(scored_claims: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` providers by mean risk score, ranked from 1 with ties broken by id."""
    return rank_providers_by_mean_score(provider_mean_scores().of(scored_claims), top_n)


def rank_providers_by_mean_score(mean_scores: DataFrame, top_n: int = 15) -> DataFrame:
    """Rank providers as ``get_top_risky_providers`` does, from a precomputed ``avg_risk_score`` per provider."""
    top_providers = (
        mean_scores.where(present("avg_risk_score"))
        .orderBy(desc("avg_risk_score"), "provider_id")
        .limit(top_n)
    )
    sorted_providers = sort_array(
        collect_list(struct(-col("avg_risk_score"), "provider_id", "avg_risk_score"))
    )
    return top_providers.select(posexplode(sorted_providers)).selectExpr(
        "col.provider_id", "col.avg_risk_score", "pos + 1 AS risk_rank"
    )


def build_signal_profile(
    claims: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count each provider's claims per signal and with multiple signals, and sum its flagged amount."""
    return (
        assess_with_repeats(claims, rules=rules)
        .where(present("provider_id"))
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("total_claims"),
            F.sum("duplicate_flag").alias("duplicate_claims"),
            F.sum("high_amount_flag").alias("high_amount_claims"),
            F.sum("repeat_flag").alias("repeat_claims"),
            expr(
                "count_if(duplicate_flag + high_amount_flag + repeat_flag >= 2)"
            ).alias("multi_signal_claims"),
            exact_sum(col("claim_amount"), where=col("high_risk") == 1).alias(
                "flagged_amount"
            ),
        )
    )


def compute_risk_concentration(scored_claims: DataFrame) -> DataFrame:
    """Rank providers by flagged claim count, with their cumulative share of flagged claims and of all claims."""
    counts = (
        scored_claims.where(present("provider_id"))
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("total_claims"),
            F.sum("high_risk").alias("flagged_claims"),
        )
    )
    ranked = over_slices(
        counts,
        [],
        [desc("flagged_claims"), "provider_id"],
        provider_rank=running_sum(lit(1)),
        flagged_so_far=running_sum("flagged_claims"),
        claims_so_far=running_sum("total_claims"),
        all_flagged=group_sum("flagged_claims"),
        all_claims=group_sum("total_claims"),
    )
    return ranked.select(
        "provider_id",
        "provider_rank",
        "total_claims",
        "flagged_claims",
        safe_ratio(col("flagged_so_far"), col("all_flagged")).alias(
            "cumulative_flagged_share"
        ),
        safe_ratio(col("claims_so_far"), col("all_claims")).alias(
            "cumulative_claim_share"
        ),
    )


def detect_monthly_spikes(
    claims: DataFrame, min_claims: int = 10, min_zscore: float = 3.0
) -> DataFrame:
    """Return the months in which a provider's claim count is far above its own monthly mean.

    Every month in the dataset's date range counts towards a provider's mean and standard deviation.
    Months without claims add nothing to the sums, so they do not need to be zero-filled.
    """
    monthly_counts = materialize(
        claims.where(present("provider_id", "claim_date"))
        .groupBy("provider_id", month_start("claim_date").alias("month"))
        .agg(F.count("*").alias("claim_count"))
    )
    num_months = number(
        monthly_counts.agg(months_between(F.max("month"), F.min("month")) + 1).first()[
            0
        ]
    )
    provider_window = Window.partitionBy("provider_id")
    count = col("claim_count").cast("double")
    claims_sum = F.sum(count).over(provider_window)
    sum_sq = F.sum(count * count).over(provider_window)
    variance = try_divide(
        num_months * sum_sq - claims_sum * claims_sum, num_months * (num_months - 1)
    )
    with_zscore = monthly_counts.select(
        "provider_id",
        format_month("month").alias("month"),
        "claim_count",
        (claims_sum / num_months).alias("mean_claims"),
        when(variance > 0, (count - claims_sum / num_months) / sqrt(variance)).alias(
            "volume_zscore"
        ),
    )
    return with_zscore.where(
        (count >= min_claims) & (col("volume_zscore") > min_zscore + _TOLERANCE)
    )


def find_repeat_links(claims: DataFrame, min_patients: int = 2) -> DataFrame:
    """Return provider pairs for which at least ``min_patients`` patients claimed at one and repeated at the other."""
    with_previous = with_previous_claim(
        claims.select(*SERIES, *SERIES_ORDER, "provider_id"), also=["provider_id"]
    )
    provider_cols = ("provider_id", "previous_provider_id")
    return (
        with_previous.where("repeat_flag = 1 AND provider_id != previous_provider_id")
        .groupBy(
            least(*provider_cols).alias("provider_a"),
            greatest(*provider_cols).alias("provider_b"),
        )
        .agg(count_distinct("patient_id").alias("shared_patients"))
        .where(col("shared_patients") >= min_patients)
    )


def find_repeat_rings(claims: DataFrame, min_patients: int = 2) -> DataFrame:
    """Assign each linked provider to a ring: its connected component in the graph of repeat links."""
    links = materialize(find_repeat_links(claims, min_patients))
    ring_members = connected_components(links, "provider_a", "provider_b").toDF(
        "provider_id", "ring_id"
    )
    ring_sizes = Lookup.of(
        ring_members.groupBy("ring_id").agg(F.count("*").alias("ring_size")), "ring_id"
    )
    link_counts = (
        links.select(explode(array("provider_a", "provider_b")).alias("provider_id"))
        .groupBy("provider_id")
        .agg(F.count("*").alias("link_count"))
    )
    return ring_sizes.attach(ring_members).join(link_counts, "provider_id")
