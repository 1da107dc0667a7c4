"""DuckDB reference SQL for the queries in ``dashboards``."""

from claimrisk.queries.exploration_sql import AMOUNT_HISTOGRAM, RISK_SCORE_HISTOGRAM
from claimrisk.queries.intake_sql import UPSERT_CLAIM_SUBMISSIONS
from claimrisk.queries.investigations_sql import TOP_RISKY_PROVIDERS
from claimrisk.queries.scores_sql import (
    CLAIMS,
    SCORED,
    sum_amounts,
    scored,
    nan_to_null,
)

SCREENED = nan_to_null("screened_claims", "risk_score", "upcoding_score")


def _half_even_mean(column: str, digits: int) -> str:
    """Build SQL for a mean rounded half-even in integer arithmetic. Values must have at most two decimals."""
    scaled_sum = f"sum({column}::DECIMAL(30, 2) * {10**digits})::HUGEINT"
    count = f"nullif(count({column}), 0)"
    quotient = f"abs({scaled_sum}) // {count}"
    twice_remainder = f"2 * (abs({scaled_sum}) % {count})"
    should_round_up = f"{twice_remainder} > {count} OR ({twice_remainder} = {count} AND {quotient} % 2 = 1)"
    return (
        f"sign({scaled_sum}) * ({quotient} + ({should_round_up})::INT) / {10**digits}"
    )


def _cells(monthly_sql: str, provider_sql: str, category_sql: str) -> str:
    tables = (
        ("monthly_claim_volumes", monthly_sql, "month", "'-'", "month"),
        (
            "provider_risk_scores",
            provider_sql,
            "provider_id",
            "provider_category",
            "provider_id, provider_category",
        ),
        (
            "anomaly_rates_by_category",
            category_sql,
            "provider_category",
            "'-'",
            "provider_category",
        ),
    )
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS table_name, {row_key}::VARCHAR AS row_key, {sub_key} AS sub_key, measure, value
        FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({table_sql}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({keys}))))"""
        for name, table_sql, row_key, sub_key, keys in tables
    )


MONTHLY_CLAIM_VOLUMES = f"""
SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS total_claims, sum(high_risk)::BIGINT AS flagged_claims,
    {_half_even_mean("high_risk", 4)} AS flag_rate,
    {sum_amounts()} AS total_amount, {sum_amounts("high_risk = 1")} AS flagged_amount
FROM {SCORED}
WHERE claim_date IS NOT NULL
GROUP BY month
"""

PROVIDER_RISK_SCORES = f"""
SELECT provider_id, provider_category, count(*) AS total_claims,
    {_half_even_mean("risk_score", 2)} AS avg_risk_score,
    sum(high_risk)::BIGINT AS high_risk_count, {_half_even_mean("high_risk", 4)} AS high_risk_rate
FROM {SCORED}
WHERE provider_id IS NOT NULL AND provider_category IS NOT NULL
GROUP BY provider_id, provider_category
"""

ANOMALY_RATES_BY_CATEGORY = f"""
SELECT provider_category, count(*) AS total_claims, {_half_even_mean("is_fraud_ground_truth", 4)} AS fraud_rate,
    {_half_even_mean("claim_amount", 2)} AS avg_claim_amount,
    {_half_even_mean("high_amount_flag", 4)} AS high_amount_flag_rate
FROM {SCORED}
WHERE provider_category IS NOT NULL
GROUP BY provider_category
"""

RISK_DRILLDOWN_TOTALS = f"""
SELECT
    ['month+provider_category+region', 'month+provider_category', 'month+region', 'month',
     'provider_category+region', 'provider_category', 'region', 'total'
    ][grouping(month, provider_category, region) + 1] AS grouped_by,
    month, provider_category, region, count(*) AS total_claims, sum(high_risk)::BIGINT AS flagged_claims,
    {sum_amounts()} AS total_amount, {sum_amounts("high_risk = 1")} AS flagged_amount
FROM (SELECT *, strftime(claim_date, '%Y-%m') AS month FROM {SCORED})
GROUP BY CUBE (month, provider_category, region)
HAVING count(*) > 0
"""

FRAUD_RATE_BY_CATEGORY = """
SELECT provider_category, sum(is_fraud_ground_truth) / count(*) AS fraud_rate,
    (row_number() OVER (ORDER BY fraud_rate DESC, provider_category))::INT AS rate_rank
FROM claims
WHERE provider_category IS NOT NULL
GROUP BY provider_category
"""

BI_MONTHLY_VOLUMES = f"""
SELECT date_trunc('month', claim_date)::DATE AS month, count(claim_id) AS total_claims,
    coalesce(sum(claim_amount), 0) AS total_claim_amount, avg(flagged_high_risk) AS flagged_rate
FROM {SCREENED}
WHERE claim_date IS NOT NULL
GROUP BY month
"""

BI_PROVIDER_RISK = f"""
SELECT provider_id, provider_category, count(claim_id) AS provider_claims, avg(risk_score) AS avg_risk_score,
    avg(flagged_high_risk) AS high_risk_share
FROM {SCREENED}
WHERE provider_id IS NOT NULL AND provider_category IS NOT NULL
GROUP BY provider_id, provider_category
"""

BI_CATEGORY_ANOMALIES = f"""
SELECT provider_category, count(claim_id) AS claim_count,
    count(*) FILTER (upcoding_score > 0.25) / count(*) AS anomaly_rate, avg(claim_amount) AS average_claim_amount
FROM {SCREENED}
WHERE provider_category IS NOT NULL
GROUP BY provider_category
"""

EXPORT_DASHBOARDS = _cells(
    MONTHLY_CLAIM_VOLUMES, PROVIDER_RISK_SCORES, ANOMALY_RATES_BY_CATEGORY
)

REPUBLISH_DASHBOARDS = f"""
WITH earlier AS ({EXPORT_DASHBOARDS}),
later AS ({EXPORT_DASHBOARDS.replace(SCORED, scored(f"({UPSERT_CLAIM_SUBMISSIONS})"))})
SELECT table_name, row_key, sub_key, measure, earlier.value AS old_value, later.value AS new_value,
    CASE
        WHEN earlier.measure IS NULL THEN 'added'
        WHEN later.measure IS NULL THEN 'removed'
        WHEN old_value IS DISTINCT FROM new_value THEN 'changed'
        ELSE 'same'
    END AS change_type
FROM earlier FULL JOIN later USING (table_name, row_key, sub_key, measure)
"""

EXPORT_BI_DASHBOARDS = _cells(
    BI_MONTHLY_VOLUMES, BI_PROVIDER_RISK, BI_CATEGORY_ANOMALIES
)

CLAIMS_OVERVIEW_REPORT = f"""
SELECT 'amount_histogram' AS chart, bin::VARCHAR AS label, claim_count::DOUBLE AS value FROM ({AMOUNT_HISTOGRAM})
UNION ALL SELECT 'risk_score_histogram', bin::VARCHAR, claim_count FROM ({RISK_SCORE_HISTOGRAM})
UNION ALL SELECT 'fraud_by_category', provider_category, 100 * fraud_rate FROM ({FRAUD_RATE_BY_CATEGORY})
UNION ALL SELECT 'monthly_volume', month, total_claims FROM ({MONTHLY_CLAIM_VOLUMES})
UNION ALL SELECT 'top_providers', provider_id, avg_risk_score FROM ({TOP_RISKY_PROVIDERS})
UNION ALL SELECT 'summary', 'claims', count(*) FROM claims
UNION ALL SELECT 'summary', 'mean_amount', avg(claim_amount) FROM {CLAIMS}
UNION ALL SELECT 'summary', 'threshold', max(threshold) FROM {SCORED}
"""
