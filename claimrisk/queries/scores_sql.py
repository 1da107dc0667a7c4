"""DuckDB reference queries for ``scores``, and SQL fragments shared with the other reference queries."""


def nan_to_null(table: str, *extra_columns: str) -> str:
    """Build a subquery that replaces NaN with null in ``claim_amount`` and ``extra_columns``.

    NaN is detected by string comparison. Parquet statistics exclude NaN, so DuckDB may optimise away a numeric check.
    """
    names = ("claim_amount", *extra_columns)
    replacements = ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}" for name in names
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def sum_amounts(condition: str = "true") -> str:
    """Build an expression that sums ``claim_amount`` as a decimal over the rows matching ``condition``."""
    return (
        f"coalesce(sum(claim_amount::DECIMAL(30, 2)) FILTER ({condition}), 0)::DOUBLE"
    )


def safe_ratio(numerator: str, denominator: str) -> str:
    """Build a division expression that evaluates to 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _with_points(source: str) -> str:
    return f"""(
        SELECT *,
            coalesce(submission_count > 1, false)::INT AS duplicate_flag,
            coalesce(claim_amount > 2.5 * cat_mean, false)::INT AS high_amount_flag,
            (claim_amount - cat_mean) / if(cat_std = 0, 1, cat_std) AS amount_zscore,
            (provider_volume - volume_mean) / if(volume_std > 0, volume_std, 1) AS provider_volume_zscore,
            40::DOUBLE * duplicate_flag AS duplicate_points,
            30::DOUBLE * high_amount_flag AS high_amount_points,
            4 * if(amount_zscore < 0, 0, if(amount_zscore > 5, 5, amount_zscore)) AS amount_points,
            2 * if(provider_volume_zscore < 0, 0, if(provider_volume_zscore > 5, 5, provider_volume_zscore))
                AS volume_points,
            duplicate_points + high_amount_points + amount_points + volume_points AS raw_score
        FROM {source})"""


def scored(source: str) -> str:
    """Build a subquery that scores the claims in ``source``, keeping all intermediate statistics and components."""
    with_group_stats = f"""(
        SELECT *,
            if(provider_category IS NULL, NULL, avg(claim_amount::DECIMAL(30, 2)) OVER category) AS cat_mean,
            if(provider_category IS NULL, NULL, round(stddev_samp(claim_amount) OVER category, 11)) AS cat_std,
            nullif(count(provider_id) OVER (PARTITION BY provider_id), 0) AS provider_volume
        FROM {source}
        WINDOW category AS (PARTITION BY provider_category))"""
    with_volume_stats = f"""(
        SELECT *, avg(provider_volume) OVER () AS volume_mean, stddev_samp(provider_volume) OVER () AS volume_std
        FROM {with_group_stats})"""
    with_scores = f"""(
        SELECT *, min(raw_score) OVER () AS raw_min, max(raw_score) OVER () AS raw_max,
            round_even((raw_score - raw_min) / nullif(raw_max - raw_min, 0) * 100 * 100, 0) / 100 AS risk_score
        FROM {_with_points(with_volume_stats)})"""
    return f"""(
        SELECT *, round(quantile_cont(risk_score, 0.92) OVER (), 6) AS threshold,
            coalesce(risk_score >= threshold, false)::INT AS high_risk
        FROM {with_scores})"""


def with_previous_claim(source: str) -> str:
    """Build a subquery that adds the previous claim for the same patient and drug to each claim in ``source``."""
    return f"""(
        SELECT *,
            if(placed, lag(claim_id) OVER series, NULL) AS previous_claim_id,
            if(placed, lag(claim_date) OVER series, NULL) AS previous_claim_date,
            if(placed, lag(provider_id) OVER series, NULL) AS previous_provider_id,
            (claim_date - previous_claim_date)::INT AS days_since,
            coalesce(days_since <= 7, false)::INT AS repeat_flag
        FROM (
            SELECT *, patient_id IS NOT NULL AND drug_code IS NOT NULL AND claim_date IS NOT NULL AS placed
            FROM {source})
        WINDOW series AS (PARTITION BY placed, patient_id, drug_code ORDER BY claim_date, claim_id))"""


def with_label_rules(source: str) -> str:
    """Build a subquery that adds a flag for each of the three labelling rules to the claims in ``source``."""
    return f"""(
        SELECT *, coalesce(submission_count > 1, false)::INT AS duplicate_rule,
            coalesce(
                provider_category IS NOT NULL
                AND claim_amount > 3 * avg(claim_amount::DECIMAL(30, 2)) OVER (PARTITION BY provider_category),
                false)::INT AS upcoding_rule,
            repeat_flag AS repeat_rule
        FROM {with_previous_claim(source)})"""


CLAIMS = nan_to_null("claims")
SCORED = scored(CLAIMS)
CATEGORISED_NEW_CLAIMS = f"(SELECT * FROM {nan_to_null('new_claims')} LEFT JOIN providers USING (provider_id))"

_NEW_CLAIMS_WITH_BASELINE = f"""(
    WITH history AS MATERIALIZED {SCORED}
    SELECT recent.*, cat_mean, cat_std,
        if(recent.provider_id IS NULL, NULL, coalesce(volume, 0)) AS provider_volume,
        (SELECT max(volume_mean) FROM history) AS volume_mean,
        (SELECT max(volume_std) FROM history) AS volume_std,
        (SELECT max(raw_min) FROM history) AS raw_min,
        (SELECT max(raw_max) FROM history) AS raw_max,
        (SELECT max(threshold) FROM history) AS threshold
    FROM {CATEGORISED_NEW_CLAIMS} AS recent
    LEFT JOIN (SELECT DISTINCT provider_category, cat_mean, cat_std FROM history) USING (provider_category)
    LEFT JOIN (SELECT provider_id, count(*) AS volume FROM history GROUP BY ALL) USING (provider_id))"""

SCORED_NEW = f"""(
    SELECT *, round_even((raw_score - raw_min) / nullif(raw_max - raw_min, 0) * 100 * 100, 0) / 100 AS unclamped,
        if(unclamped < 0, 0, if(unclamped > 100, 100, unclamped)) AS risk_score,
        coalesce(risk_score >= threshold, false)::INT AS high_risk
    FROM {_with_points(_NEW_CLAIMS_WITH_BASELINE)})"""

RULE_LABELS = f"""
SELECT claim_id, provider_id, provider_category, drug_code, claim_amount, claim_date, patient_id,
    submission_count, region, greatest(duplicate_rule, upcoding_rule, repeat_rule) AS rule_label
FROM {with_label_rules(CATEGORISED_NEW_CLAIMS)}
"""

SCORE_CLAIMS = f"""
SELECT claim_id, provider_id, provider_category, drug_code, claim_amount, claim_date, patient_id,
    submission_count, region, is_fraud_ground_truth, duplicate_flag, cat_mean, cat_std, amount_zscore,
    high_amount_flag, provider_volume, provider_volume_zscore, risk_score, high_risk
FROM {SCORED}
"""

SCORE_NEW_CLAIMS = f"""
SELECT claim_id, provider_category, duplicate_flag, high_amount_flag, amount_zscore, provider_volume_zscore,
    risk_score, high_risk
FROM {SCORED_NEW}
"""

CATEGORY_AMOUNT_STATS = f"""
SELECT provider_category, count(claim_amount) AS amount_count, avg(claim_amount) AS cat_mean,
    stddev_samp(claim_amount) AS cat_std
FROM {CLAIMS}
WHERE provider_category IS NOT NULL
GROUP BY provider_category
"""

PROVIDER_VOLUME = """
SELECT provider_id, count(*) AS provider_volume FROM claims WHERE provider_id IS NOT NULL GROUP BY provider_id
"""

TRIMMED_CATEGORY_BASELINES = f"""
WITH RECURSIVE amounts AS (
    SELECT provider_category, claim_amount::DECIMAL(30, 2) AS amount
    FROM {CLAIMS}
    WHERE provider_category IS NOT NULL AND claim_amount > 0
), trimming AS (
    SELECT provider_category, count(*) AS amount_count, avg(amount) AS plain_mean,
        count(*) AS kept_count, avg(amount) AS trimmed_mean, 0 AS rounds
    FROM amounts
    GROUP BY provider_category
    UNION ALL
    SELECT provider_category, amount_count, plain_mean, count(*), avg(amount), rounds + 1
    FROM trimming JOIN amounts USING (provider_category)
    WHERE amount <= 2.5 * trimmed_mean
    GROUP BY provider_category, amount_count, plain_mean, kept_count, rounds
    HAVING count(*) < kept_count
)
SELECT * FROM trimming QUALIFY rounds = max(rounds) OVER (PARTITION BY provider_category)
"""

UPCODING_SUSPECTS = f"""
SELECT claim_id, provider_id, provider_category, claim_amount, cat_mean, claim_amount - cat_mean AS excess_amount,
    amount_zscore, (claim_amount > 3 * cat_mean)::INT AS above_triple
FROM {SCORED}
WHERE high_amount_flag = 1
"""

STANDARDIZED_INDICATORS = f"""
SELECT claim_id,
    (duplicate_flag - avg(duplicate_flag) OVER ()) / nullif(stddev_pop(duplicate_flag) OVER (), 0) AS duplicate_z,
    (high_amount_flag - avg(high_amount_flag) OVER ()) / nullif(stddev_pop(high_amount_flag) OVER (), 0)
        AS high_amount_z,
    if(amount_zscore < -3, -3, if(amount_zscore > 10, 10, amount_zscore)) AS amount_z_clipped,
    if(provider_volume_zscore < -3, -3, if(provider_volume_zscore > 10, 10, provider_volume_zscore))
        AS volume_z_clipped
FROM {SCORED}
"""

LABEL_SUMMARY = f"""
SELECT count(*) AS claim_count, count(*) FILTER (is_fraud_ground_truth = 1) AS fraud_count,
    {safe_ratio("100 * fraud_count", "claim_count")} AS fraud_pct
FROM claims
"""

LABEL_RULE_OVERLAP = f"""
SELECT duplicate_rule, upcoding_rule, repeat_rule, count(*) AS claim_count,
    sum(is_fraud_ground_truth)::BIGINT AS fraud_count, avg(is_fraud_ground_truth) AS fraud_rate
FROM {with_label_rules(CLAIMS)}
GROUP BY duplicate_rule, upcoding_rule, repeat_rule
"""

_WITH_PAST_STATISTICS = f"""(
    WITH days AS (SELECT DISTINCT claim_date AS day FROM claims),
    history AS (SELECT day, provider_id, provider_category, claim_amount FROM days JOIN {CLAIMS} ON claim_date < day),
    categories AS (
        SELECT day AS claim_date, provider_category, avg(claim_amount::DECIMAL(30, 2)) AS cat_mean,
            round(stddev_samp(claim_amount), 11) AS cat_std
        FROM history GROUP BY ALL),
    volumes AS (
        SELECT day AS claim_date, provider_id, count(*) AS volume
        FROM history WHERE provider_id IS NOT NULL GROUP BY ALL),
    spreads AS (
        SELECT claim_date, avg(volume) AS volume_mean, stddev_samp(volume) AS volume_std
        FROM history JOIN volumes ON day = claim_date AND history.provider_id = volumes.provider_id GROUP BY ALL)
    SELECT *, if(provider_id IS NULL, NULL, coalesce(volume, 0)) AS provider_volume
    FROM {CLAIMS}
    LEFT JOIN categories USING (claim_date, provider_category)
    LEFT JOIN volumes USING (claim_date, provider_id)
    LEFT JOIN spreads USING (claim_date))"""

POINT_IN_TIME_INDICATORS = f"""
SELECT claim_id, claim_date, is_fraud_ground_truth, duplicate_flag, cat_mean, cat_std, amount_zscore, high_amount_flag,
    provider_volume, provider_volume_zscore
FROM {_with_points(_WITH_PAST_STATISTICS)}
"""
