"""DuckDB reference queries for the final results of the jobs in ``streams``."""

from claimrisk.queries.intake_sql import LATEST_SUBMISSIONS, SUBMISSIONS
from claimrisk.queries.scores_sql import SCORED_NEW, with_previous_claim, sum_amounts

STREAM_MONTHLY_VOLUMES = f"""
SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS submissions, {sum_amounts()} AS total_amount,
    count(*) FILTER (received_at::DATE - claim_date > 30) AS late_submissions
FROM {SUBMISSIONS}
WHERE claim_date IS NOT NULL
GROUP BY month
"""

STREAM_DUPLICATE_SUBMISSIONS = f"""
SELECT claim_id, count(*) AS submission_count,
    first(submission_id ORDER BY received_at, submission_id) AS first_submission_id,
    last(submission_id ORDER BY received_at, submission_id) AS last_submission_id,
    first(claim_amount ORDER BY received_at, submission_id) AS first_amount,
    last(claim_amount ORDER BY received_at, submission_id) AS last_amount
FROM {SUBMISSIONS}
WHERE claim_id IS NOT NULL
GROUP BY claim_id
HAVING count(*) > 1
"""

STREAM_CATEGORY_STATS = f"""
SELECT provider_category, count(*) AS claim_count, avg(claim_amount) AS cat_mean, stddev_samp(claim_amount) AS cat_std
FROM {LATEST_SUBMISSIONS}
WHERE provider_category IS NOT NULL
GROUP BY provider_category
"""

STREAM_PROVIDER_VOLUME = f"""
SELECT provider_id, period_start, count(*) AS submissions, {sum_amounts()} AS total_amount
FROM (SELECT *, received_at::DATE - unnest(range(7))::INT AS period_start FROM {SUBMISSIONS})
WHERE provider_id IS NOT NULL
GROUP BY provider_id, period_start
"""

STREAM_REPEAT_ALERTS = f"""
SELECT claim_id, patient_id, drug_code, claim_date, previous_claim_id, days_since
FROM {with_previous_claim("new_claims")}
WHERE repeat_flag = 1
"""

STREAM_REVIEW_ALERTS = f"""
SELECT claim_id, provider_id, provider_category, claim_date, claim_amount, risk_score
FROM {SCORED_NEW}
WHERE high_risk = 1
"""
