"""DuckDB reference queries for the exact results in ``review``."""

from claimrisk.queries.dashboards_sql import SCREENED
from claimrisk.queries.scores_sql import (
    SCORED,
    with_previous_claim,
    sum_amounts,
    safe_ratio,
)

_TOTAL_FRAUD_COUNT = "(SELECT sum(is_fraud_ground_truth) FROM claims)"
_BUDGET_QUANTILES = [percentile / 100 for percentile in range(99, -1, -1)]

REVIEW_SUMMARY = f"""
SELECT count(*) AS total_claims, count(*) - count(risk_score) AS unscored_claims, max(threshold) AS threshold,
    count(*) FILTER (high_risk = 1) AS flagged_claims, 100 * avg(high_risk) AS flagged_pct,
    100 - flagged_pct AS review_reduction_pct
FROM {SCORED}
"""

REVIEW_QUEUE = f"""
SELECT row_number() OVER (ORDER BY risk_score DESC, claim_id) AS queue_position, claim_id, provider_id, claim_amount,
    risk_score, duplicate_points, high_amount_points, amount_points, volume_points
FROM {SCORED}
WHERE high_risk = 1
"""

MARK_SCREENED_CLAIMS = f"""
SELECT claim_id,
    EXISTS (FROM screened_claims WHERE claim_id = scored.claim_id)::INT AS screened,
    EXISTS (FROM screened_claims WHERE claim_id = scored.claim_id AND flagged_high_risk = 1)::INT AS screen_flag,
    high_risk,
    (high_risk = 1 OR EXISTS (FROM screened_claims WHERE claim_id = scored.claim_id AND flagged_high_risk = 1))::INT
        AS needs_review
FROM {SCORED} AS scored
"""

RULE_METRICS = f"""
SELECT count(*) AS total_claims, count(*) FILTER (is_fraud_ground_truth = 1) AS total_fraud,
    {safe_ratio("100 * total_fraud", "total_claims")} AS fraud_pct, count(*) FILTER (high_risk = 1) AS total_flagged,
    count(*) FILTER (high_risk = 1 AND is_fraud_ground_truth = 1) AS fraud_in_flag,
    {safe_ratio("fraud_in_flag", "total_fraud")} AS rule_recall, {safe_ratio("fraud_in_flag", "total_flagged")} AS rule_precision
FROM {SCORED}
"""

RULE_CONFUSION_MATRIX = f"""
SELECT actual, count(*) FILTER (high_risk = 0) AS predicted_legit, count(*) FILTER (high_risk = 1) AS predicted_fraud
FROM (VALUES (0, 'Actual Legit'), (1, 'Actual Fraud')) AS classes (is_fraud_ground_truth, actual)
LEFT JOIN {SCORED} USING (is_fraud_ground_truth)
GROUP BY actual
"""

RISK_AUC_BY_CATEGORY = f"""
SELECT provider_category, count(*) FILTER (is_fraud) AS fraud_claims, count(*) FILTER (NOT is_fraud) AS legit_claims,
    (sum(mid_rank) FILTER (is_fraud) - fraud_claims * (fraud_claims + 1) / 2)
        / nullif(fraud_claims * legit_claims, 0) AS roc_auc
FROM (
    SELECT provider_category, is_fraud_ground_truth = 1 AS is_fraud,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {SCORED}
    WHERE risk_score IS NOT NULL
    WINDOW by_score AS (PARTITION BY provider_category ORDER BY risk_score))
GROUP BY provider_category
"""

REVIEW_CAPACITY_CURVE = f"""
WITH scored AS MATERIALIZED {SCORED}, budgets AS (
    SELECT review_pct, round(quantiles[review_pct], 6) AS threshold
    FROM (
        SELECT quantiles, unnest(range(1, 101))::INT AS review_pct
        FROM (SELECT quantile_cont(risk_score, {_BUDGET_QUANTILES}) AS quantiles FROM scored))
)
SELECT review_pct, budgets.threshold, count(risk_score) AS flagged_claims,
    count(*) FILTER (is_fraud_ground_truth = 1) AS fraud_caught,
    {safe_ratio("fraud_caught", _TOTAL_FRAUD_COUNT)} AS fraud_recall, {safe_ratio("fraud_caught", "flagged_claims")} AS fraud_precision
FROM budgets LEFT JOIN scored ON risk_score >= budgets.threshold
GROUP BY review_pct, budgets.threshold
"""

SIGNAL_ABLATION = f"""
WITH variants AS (
    SELECT high_risk AS usual_flag, is_fraud_ground_truth, dropped_signal,
        duplicate_points * (dropped_signal != 'duplicate_flag')::INT
        + high_amount_points * (dropped_signal != 'high_amount_flag')::INT
        + amount_points * (dropped_signal != 'amount_zscore')::INT
        + volume_points * (dropped_signal != 'provider_volume_zscore')::INT AS raw
    FROM unnest(['none', 'duplicate_flag', 'high_amount_flag', 'amount_zscore', 'provider_volume_zscore'])
        AS signals (dropped_signal)
    LEFT JOIN {SCORED} ON true
), rescaled AS (
    SELECT *, min(raw) OVER variant AS low, max(raw) OVER variant AS high,
        round_even((raw - low) / nullif(high - low, 0) * 100 * 100, 0) / 100 AS score
    FROM variants
    WINDOW variant AS (PARTITION BY dropped_signal)
), flagged AS (
    SELECT *, coalesce(score >= round(quantile_cont(score, 0.92) OVER (PARTITION BY dropped_signal), 6), false) AS flag
    FROM rescaled
)
SELECT dropped_signal, count(*) FILTER (flag) AS flagged_claims,
    count(*) FILTER (flag AND is_fraud_ground_truth = 1) AS fraud_caught,
    count(*) FILTER (flag::INT != usual_flag) AS changed_claims,
    {safe_ratio("fraud_caught", _TOTAL_FRAUD_COUNT)} AS fraud_recall, {safe_ratio("fraud_caught", "flagged_claims")} AS fraud_precision
FROM flagged
GROUP BY dropped_signal
"""

MISSED_FRAUD_BY_CATEGORY = f"""
SELECT provider_category, count(*) AS fraud_claims, count(*) FILTER (high_risk = 0) AS missed_claims,
    missed_claims / fraud_claims AS miss_rate, {sum_amounts("high_risk = 0")} AS missed_amount,
    count(*) FILTER (high_risk = 0 AND risk_score IS NULL) AS missed_unscored,
    count(*) FILTER (high_risk = 0 AND repeat_flag = 1) AS missed_repeats
FROM {with_previous_claim(SCORED)}
WHERE is_fraud_ground_truth = 1
GROUP BY provider_category
"""

SCREENING_CLASSIFICATION_REPORT = f"""
WITH opinions AS (
    SELECT flagged_high_risk AS predicted, is_fraud_ground_truth AS actual
    FROM screened_claims JOIN claims USING (claim_id)
    WHERE flagged_high_risk IS NOT NULL
), counts AS (
    SELECT label, (SELECT count(*) FROM opinions WHERE predicted = class AND actual = class) AS hits,
        (SELECT count(*) FROM opinions WHERE predicted = class) AS predictions,
        (SELECT count(*) FROM opinions WHERE actual = class) AS support
    FROM (VALUES (0, 'Legit'), (1, 'Fraud')) AS classes (class, label)
), per_class AS (
    SELECT label, hits, support, {safe_ratio("hits", "predictions")} AS p, {safe_ratio("hits", "support")} AS r,
        {safe_ratio("2 * p * r", "p + r")} AS f
    FROM counts
)
SELECT label, p AS precision, r AS recall, f AS f1_score, support::DOUBLE AS support FROM per_class
UNION ALL SELECT 'accuracy', {safe_ratio("sum(hits)", "sum(support)")} AS share, share, share, share FROM per_class
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM per_class
UNION ALL
SELECT 'weighted avg', {", ".join(safe_ratio(f"sum({metric} * support)", "sum(support)") for metric in "prf")}, sum(support)
FROM per_class
"""

SCREENING_ROC_CURVE = f"""
WITH steps AS (
    SELECT risk_score AS threshold, count(*) FILTER (is_fraud_ground_truth = 0) AS legit,
        count(*) FILTER (is_fraud_ground_truth = 1) AS frauds
    FROM {SCREENED} JOIN claims USING (claim_id)
    WHERE risk_score IS NOT NULL
    GROUP BY risk_score
), running AS (
    SELECT *, (sum(legit) OVER downwards)::BIGINT AS false_positives,
        (sum(frauds) OVER downwards)::BIGINT AS true_positives,
        sum(legit) OVER () AS all_legit, sum(frauds) OVER () AS all_frauds,
        row_number() OVER downwards = 1 OR lead([legit, frauds]) OVER downwards IS DISTINCT FROM [legit, frauds] AS kept
    FROM steps
    WINDOW downwards AS (ORDER BY threshold DESC)
), points AS (
    SELECT threshold, false_positives, true_positives, false_positives / all_legit AS fpr,
        true_positives / all_frauds AS tpr,
        sum(legit * (true_positives - frauds / 2)) OVER () / (all_legit * all_frauds) AS roc_auc, kept
    FROM running
    WHERE all_legit > 0 AND all_frauds > 0
)
SELECT * EXCLUDE (kept) FROM points WHERE kept
UNION ALL SELECT DISTINCT NULL, 0, 0, 0, 0, roc_auc FROM points
"""
