"""Automated triage of the claims that the risk score does not flag.

Most fraud missed by the score shows signals that the score does not use. Each unflagged claim is
assigned its first matching signal, and each signal's fraud rate is estimated from past audit
labels. A signal alone does not trigger escalation: its claims are cleared unless the labels show
an elevated fraud rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import stash
from claimrisk.functions.draws import DEFAULT_SEED, seeded_randint
from claimrisk.functions.numbers import safe_ratio, total
from claimrisk.operators.repeats import NEAR_REPEAT_DAYS
from claimrisk.operators.scoring import DEFAULT_RULES, ScoringRules, assess_with_repeats
from claimrisk.schemas import LABEL

# SQL predicate for each signal, in order of precedence.
SIGNAL_CONDITIONS = {
    "resubmitted": "duplicate_flag = 1",
    "quick_repeat_same_provider": "repeat_flag = 1 AND provider_id = previous_provider_id",
    "quick_repeat_other_provider": "repeat_flag = 1",
    "repeat_just_outside_window": f"days_since <= {NEAR_REPEAT_DAYS}",
    "high_amount": "high_amount_flag = 1",
    "implausible_submission_count": "submission_count IS NULL OR submission_count < 1",
    "unscored": "risk_score IS NULL",
}
NO_SIGNAL = "no_signal"

_NUM_FOLDS = 10
# Each signal's fraud rate is smoothed towards the overall rate, with a prior weight of this many claims.
_PRIOR_CLAIMS = 10


def light_triage(
    claims: DataFrame,
    lift: float = 3.0,
    seed: int = DEFAULT_SEED,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each unflagged claim's first matching signal, fraud probability and 'escalate' or 'clear' decision.

    A claim is escalated when its fraud probability exceeds ``lift`` times the overall rate for
    unflagged claims. Rates are computed out of fold, so a claim's own label never leaks into its
    decision, and the result reflects expected performance on unlabelled claims.
    """
    output_cols = (
        "claim_id",
        "provider_id",
        "provider_category",
        "claim_amount",
        "risk_score",
    )
    scored = assess_with_repeats(claims, LABEL, rules=rules)
    reason = coalesce(
        *(when(expr(condition), name) for name, condition in SIGNAL_CONDITIONS.items()),
        lit(NO_SIGNAL),
    )
    fold = seeded_randint("claim_id", _NUM_FOLDS, "triage folds", seed)
    unflagged = stash(
        scored.where("high_risk = 0").select(
            *output_cols, LABEL, reason.alias("reason"), fold.alias("fold")
        )
    )
    should_escalate = col("fraud_probability") > col("overall_rate") * lift
    return (
        _compute_out_of_fold_rates(unflagged)
        .attach(unflagged)
        .select(
            *output_cols,
            "reason",
            "fraud_probability",
            when(should_escalate, "escalate").otherwise("clear").alias("decision"),
        )
    )


def _compute_out_of_fold_rates(unflagged: DataFrame) -> Lookup:
    """Compute the smoothed and overall fraud rates per signal and fold, from labelled claims in the other folds."""
    fold_counts = unflagged.groupBy("reason", col("fold").alias("own_fold")).agg(
        count(LABEL).alias("audited"), F.sum(LABEL).alias("frauds")
    )
    is_other_fold = col("fold") != col("own_fold")
    out_of_fold_counts = (
        fold_counts.withColumn(
            "fold", explode(sequence(lit(0).cast("long"), lit(_NUM_FOLDS - 1)))
        )
        .groupBy("reason", "fold")
        .agg(
            *(
                total(col(count_col), where=is_other_fold).alias(count_col)
                for count_col in ("audited", "frauds")
            )
        )
    )
    fold_window = Window.partitionBy("fold")
    overall_rate = safe_ratio(
        F.sum("frauds").over(fold_window), F.sum("audited").over(fold_window)
    )
    probability = (col("frauds") + overall_rate * _PRIOR_CLAIMS) / (
        col("audited") + _PRIOR_CLAIMS
    )
    rates = out_of_fold_counts.withColumns(
        {"overall_rate": overall_rate, "fraud_probability": probability}
    )
    return Lookup.of(rates.drop("audited", "frauds"), "reason", "fold")
