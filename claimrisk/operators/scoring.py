"""Compute the 0 to 100 risk score and flag the highest-risk claims for review.

Indicators are weighted into points, the total is min-max scaled, and claims at or above a quantile
of the result are flagged. All table-level statistics are held in a ``Baseline``. Scoring against a
baseline is a row-level operation, so it also works for newly arriving claims.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import materialize
from claimrisk.functions.hundredths import to_hundredths
from claimrisk.functions.numbers import (
    as_flag,
    clip,
    number,
    round_to,
    integer_quantiles,
)
from claimrisk.operators.indicators import HIGH_AMOUNT_MULTIPLE, PeerStatistics
from claimrisk.operators.repeats import SERIES, SERIES_ORDER, with_previous_claim
from claimrisk.schemas import SCORE_COLUMNS

SCORING_INPUT_COLUMNS = (
    "provider_id",
    "provider_category",
    "claim_amount",
    "submission_count",
)
# Maps each indicator column to its points column.
POINTS_COLUMN_BY_INDICATOR = {
    "duplicate_flag": "duplicate_points",
    "high_amount_flag": "high_amount_points",
    "amount_zscore": "amount_points",
    "provider_volume_zscore": "volume_points",
}


@dataclass(frozen=True)
class ScoringRules:
    """Indicator weights (maximum points) and the quantile that sets the review threshold.

    A z-score contributes no points at or below 0, and its full weight at or above ``zscore_cap``.
    """

    duplicate_weight: float = 40.0
    high_amount_weight: float = 30.0
    amount_weight: float = 20.0
    volume_weight: float = 10.0
    zscore_cap: float = 5.0
    high_amount_multiple: float = HIGH_AMOUNT_MULTIPLE
    review_quantile: float = 0.92

    def with_points(self, claims: DataFrame, peer_stats: PeerStatistics) -> DataFrame:
        """Add the indicators, their points and ``raw_score``, which is null if any term is null."""

        def zscore_points(zscore_col: str, weight: float) -> Column:
            return clip(col(zscore_col), 0, self.zscore_cap) * (
                weight / self.zscore_cap
            )

        points = {
            "duplicate_points": col("duplicate_flag") * float(self.duplicate_weight),
            "high_amount_points": col("high_amount_flag")
            * float(self.high_amount_weight),
            "amount_points": zscore_points("amount_zscore", self.amount_weight),
            "volume_points": zscore_points(
                "provider_volume_zscore", self.volume_weight
            ),
        }
        indicators = peer_stats.with_indicators(claims, self.high_amount_multiple)
        return indicators.withColumns(
            points | {"raw_score": reduce(add, points.values())}
        )


DEFAULT_RULES = ScoringRules()


@dataclass(frozen=True)
class ScoreScale:
    """Min-max scaling bounds for the raw score, and the high-risk threshold on the scaled score."""

    raw_min: float | None
    raw_max: float | None
    threshold: float | None

    @classmethod
    def of(cls, raw_counts: DataFrame, review_quantile: float) -> "ScoreScale":
        """Fit the scale on a materialized table of ``raw_score`` and ``claim_count``."""
        scale = cls(
            *raw_counts.agg(F.min("raw_score"), F.max("raw_score")).first(),
            threshold=None
        )
        (threshold,) = compute_risk_thresholds(
            scale.with_risk(raw_counts), [review_quantile]
        )
        return replace(scale, threshold=threshold)

    def risk_score(self, raw_score: Column) -> Column:
        """Scale a raw score to 0..100 with two decimals; null if the min and max are equal."""
        if self.raw_min == self.raw_max:
            return number(None)
        clipped = clip(raw_score, self.raw_min, self.raw_max)
        return round_to(
            (clipped - self.raw_min) / (self.raw_max - self.raw_min) * 100, 2
        )

    def high_risk(self, risk_score: Column) -> Column:
        """Return 1 for scores at or above the threshold, so all ties at the threshold are flagged."""
        return as_flag(risk_score >= number(self.threshold))

    def with_risk(self, raw_scores: DataFrame) -> DataFrame:
        """Add ``risk_score`` and ``high_risk`` to rows with a ``raw_score``."""
        scored = raw_scores.withColumn("risk_score", self.risk_score(col("raw_score")))
        return scored.withColumn("high_risk", self.high_risk(col("risk_score")))


@dataclass(frozen=True)
class Baseline:
    """Scoring parameters fitted on a claims table. Each claim is scored against them independently."""

    rules: ScoringRules
    peers: PeerStatistics
    scale: ScoreScale

    def score(self, claims: DataFrame) -> DataFrame:
        """Add all nine scoring columns."""
        scored = self.scale.with_risk(self.rules.with_points(claims, self.peers))
        return scored.select(*claims.columns, *SCORE_COLUMNS)

    def assess(self, claims: DataFrame) -> DataFrame:
        """Add the two flags, the points, the score and ``high_risk``, without the underlying statistics.

        Prefer this to ``score`` when those are not needed, as the join is cheaper: see ``with_raw_score``.
        """
        return self.scale.with_risk(with_raw_score(claims, self.peers, self.rules))

    def for_flagging(self) -> "Baseline":
        """Drop providers at or below the mean volume. They count as unseen; scores and flags are unchanged."""
        return replace(
            self, peers=replace(self.peers, volumes=self.peers.volumes.above_mean())
        )


def compute_risk_thresholds(
    score_counts: DataFrame, quantiles: Sequence[float]
) -> list[float | None]:
    """Compute exact quantiles of ``risk_score`` weighted by ``claim_count``; each is None if there are no scores.

    Scores from 0 to 100 with two decimals have at most 10,001 distinct values, so no approximation is needed.
    """
    counts = score_counts.groupBy(to_hundredths(col("risk_score")).alias("score")).agg(
        F.sum("claim_count").alias("claims")
    )
    quantile_values = counts.agg(
        integer_quantiles(col("score"), quantiles, col("claims"))
    ).first()[0]
    return (
        [value / 100 for value in quantile_values]
        if quantile_values
        else [None] * len(quantiles)
    )


def with_raw_score(
    claims: DataFrame, peer_stats: PeerStatistics, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the two flags, the points and the ``raw_score``.

    Only providers above the mean volume get volume points, so only they are joined. This subset is
    usually small enough to broadcast even when the full provider table is not.
    """
    raw_scores = rules.with_points(
        claims, replace(peer_stats, volumes=peer_stats.volumes.above_mean())
    )
    return raw_scores.select(
        *claims.columns,
        "duplicate_flag",
        "high_amount_flag",
        *POINTS_COLUMN_BY_INDICATOR.values(),
        "raw_score"
    )


def fit_baseline_and_count_scores(
    claims: DataFrame, *group_cols: str, rules: ScoringRules = DEFAULT_RULES
) -> tuple[Baseline, DataFrame]:
    """Fit the baseline and return it with the ``claim_count`` per raw score and ``group_cols``.

    The counts include ``risk_score`` and ``high_risk``, and a risk score may appear in several rows.
    They are a by-product of fitting, so reports that only count claims need no extra scan.
    """
    peer_stats = PeerStatistics.of(claims)
    raw_scores = with_raw_score(claims, peer_stats, rules)
    raw_counts = materialize(
        raw_scores.groupBy("raw_score", *group_cols).agg(
            count("*").alias("claim_count")
        )
    )
    scale = ScoreScale.of(raw_counts, rules.review_quantile)
    return Baseline(rules, peer_stats, scale), scale.with_risk(raw_counts)


def fit_baseline(claims: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> Baseline:
    """Fit the peer statistics, score range and threshold on ``claims``."""
    return fit_baseline_and_count_scores(claims, rules=rules)[0]


def score_claims(claims: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add the nine scoring columns, using a baseline fitted on the same claims."""
    return fit_baseline(claims, rules).score(claims)


def assess_claims(claims: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add flags, points, score and ``high_risk``, using a baseline fitted on the same claims."""
    return fit_baseline(claims, rules).assess(claims)


def assess_with_repeats(
    claims: DataFrame, *extra_cols: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``assess_claims``, but also add previous-claim columns, which do not affect the score.

    Only the columns required by the two steps, plus ``extra_cols``, are shuffled.
    """
    projected = claims.select(
        *SERIES, *SERIES_ORDER, *SCORING_INPUT_COLUMNS, *extra_cols
    )
    baseline, claims_with_previous = run_concurrently(
        claims.sparkSession,
        lambda: fit_baseline(projected, rules),
        lambda: with_previous_claim(projected, ["provider_id"]),
    )
    return baseline.assess(claims_with_previous)
