"""DuckDB reference SQL for the exact (non-approximate) queries in ``exploration``."""

from claimrisk.queries.scores_sql import CLAIMS, SCORED, nan_to_null

PROCESSED = nan_to_null("processed_claims")

PROFILE_CLAIMS = f"""
SELECT provider_id, provider_category, count(claim_id) AS claim_count, avg(claim_amount) AS avg_claim_amount,
    avg(is_flagged) AS flagged_rate
FROM {PROCESSED}
WHERE provider_id IS NOT NULL AND provider_category IS NOT NULL
GROUP BY provider_id, provider_category
"""

EDA_MONTHLY_SUMMARY = f"""
SELECT date_trunc('month', claim_date)::DATE AS month, count(claim_id) AS claim_count,
    coalesce(sum(claim_amount), 0) AS total_amount, avg(is_flagged) AS flagged_rate
FROM {PROCESSED}
WHERE claim_date IS NOT NULL
GROUP BY month
"""

MONTHLY_CLAIM_COUNTS = """
SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claim_count
FROM claims
WHERE claim_date IS NOT NULL
GROUP BY month
"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{variable}' AS variable,
        nullif(corr(extract.{variable}, extract.claim_amount), 'NaN') AS claim_amount,
        nullif(corr(extract.{variable}, extract.submission_count), 'NaN') AS submission_count,
        nullif(corr(extract.{variable}, extract.is_flagged), 'NaN') AS is_flagged
    FROM {PROCESSED} AS extract"""
    for variable in ("claim_amount", "submission_count", "is_flagged")
)

AMOUNT_HISTOGRAM = f"""
WITH span AS (
    SELECT if(min(claim_amount) = max(claim_amount), 0.5, 0) AS margin, min(claim_amount) - margin AS low,
        max(claim_amount) + margin AS high, avg(claim_amount) AS mean_amount
    FROM {CLAIMS}
), bins AS (
    SELECT bin, low + (high - low) * (bin - 1) / 60 AS bin_low, low + (high - low) * bin / 60 AS bin_high, mean_amount
    FROM (SELECT *, unnest(range(1, 61))::INT AS bin FROM span WHERE low IS NOT NULL)
)
SELECT bin, bin_low, bin_high, count(claim_amount) AS claim_count, mean_amount
FROM bins LEFT JOIN {CLAIMS}
    ON claim_amount >= bin_low - 1e-9 AND claim_amount < bin_high + if(bin = 60, 1, -1e-9)
GROUP BY bin, bin_low, bin_high, mean_amount
"""

RISK_SCORE_HISTOGRAM = f"""
WITH scores AS MATERIALIZED (
    SELECT risk_score::DECIMAL(9, 2) * 60 AS sixtieths, threshold FROM {SCORED} WHERE risk_score IS NOT NULL
), bins AS (
    SELECT unnest(range(1, 61))::INT AS bin, threshold FROM (SELECT DISTINCT threshold FROM scores)
)
SELECT bin, 100 * (bin - 1) / 60 AS bin_low, 100 * bin / 60 AS bin_high, count(sixtieths) AS claim_count,
    bins.threshold
FROM bins LEFT JOIN scores ON sixtieths >= 100 * (bin - 1) AND sixtieths < 100 * bin + (bin = 60)::INT
GROUP BY bin, bins.threshold
"""

AMOUNT_DENSITY = f"""
WITH amounts AS (
    SELECT claim_amount, count(*) OVER () AS n, min(claim_amount) OVER () AS low, max(claim_amount) OVER () AS high,
        stddev_samp(claim_amount) OVER () * pow(n, -0.2) AS bandwidth
    FROM {PROCESSED}
    WHERE claim_amount IS NOT NULL
), kernels AS (
    SELECT point, low + (high - low) * (point - 1) / 199 AS amount, n * (high - low) / 50 AS area,
        exp(-pow((amount - claim_amount) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())) AS kernel
    FROM (SELECT *, unnest(range(1, 201))::INT AS point FROM amounts WHERE low < high)
)
SELECT point, amount, if(avg(kernel) < 1e-15, 0, avg(kernel)) AS density, density * area AS scaled_count
FROM kernels
GROUP BY point, amount, area
"""

_CLAIMS_WITH_FENCES = f"""(
    SELECT *, quantile_cont(claim_amount, 0.25) OVER category AS q1, median(claim_amount) OVER category AS median,
        quantile_cont(claim_amount, 0.75) OVER category AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        claim_amount < low_fence - 1e-9 AS is_low, claim_amount > high_fence + 1e-9 AS is_high
    FROM {PROCESSED}
    WHERE provider_category IS NOT NULL AND claim_amount IS NOT NULL
    WINDOW category AS (PARTITION BY provider_category))"""

AMOUNT_BOX_STATS = f"""
SELECT provider_category, count(*) AS amount_count, q1, median, q3,
    least(q1, min(claim_amount) FILTER (NOT is_low)) AS whisker_low,
    greatest(q3, max(claim_amount) FILTER (NOT is_high)) AS whisker_high,
    count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers
FROM {_CLAIMS_WITH_FENCES}
GROUP BY provider_category, q1, median, q3
"""

AMOUNT_BOX_OUTLIERS = f"""
SELECT claim_id, provider_category, claim_amount, if(is_low, 'low', 'high') AS side,
    if(is_low, low_fence, high_fence) AS fence
FROM {_CLAIMS_WITH_FENCES}
WHERE is_low OR is_high
"""
