"""DuckDB reference SQL for the exact (non-approximate) queries in ``investigations``."""

from claimrisk.queries.scores_sql import (
    CLAIMS,
    SCORED,
    SCORED_NEW,
    with_previous_claim,
    sum_amounts,
    safe_ratio,
)

DAYS_SINCE_PREVIOUS_CLAIM = f"""
SELECT claim_id, previous_claim_id, previous_claim_date, days_since, repeat_flag FROM {with_previous_claim("claims")}
"""

REPEAT_CLAIM_EPISODES = f"""
SELECT patient_id, drug_code, min(claim_date) AS first_date, max(claim_date) AS last_date, count(*) AS claim_count,
    count(DISTINCT provider_id) AS provider_count, {sum_amounts()} AS total_amount
FROM (
    SELECT *, sum(1 - repeat_flag) OVER (PARTITION BY patient_id, drug_code ORDER BY claim_date, claim_id) AS episode
    FROM {with_previous_claim(CLAIMS)}
    WHERE placed)
GROUP BY patient_id, drug_code, episode
HAVING count(*) > 1
"""

DOUBLE_BILLED_CLAIMS = f"""
SELECT provider_id, patient_id, drug_code, claim_date, claim_amount, min(claim_id) AS first_claim_id,
    count(*) AS claim_count, claim_amount * (count(*) - 1) AS excess_amount
FROM {CLAIMS}
WHERE COLUMNS(['provider_id', 'patient_id', 'drug_code', 'claim_date', 'claim_amount']) IS NOT NULL
GROUP BY provider_id, patient_id, drug_code, claim_date, claim_amount
HAVING count(*) > 1
"""

PROVIDER_SHOPPING_PATIENTS = f"""
SELECT patient_id, drug_code, date_trunc('quarter', claim_date)::DATE AS quarter_start,
    count(DISTINCT provider_id) AS provider_count, count(*) AS claim_count, {sum_amounts()} AS total_amount
FROM {CLAIMS}
WHERE COLUMNS(['patient_id', 'drug_code', 'claim_date']) IS NOT NULL
GROUP BY patient_id, drug_code, quarter_start
HAVING provider_count >= 3
"""

PROVIDER_VOLUME_OUTLIERS = f"""
SELECT provider_id, provider_volume, round(quantile_cont(provider_volume, 0.9) OVER (), 6) AS volume_cutoff,
    provider_volume_zscore
FROM (SELECT DISTINCT provider_id, provider_volume, provider_volume_zscore FROM {SCORED})
QUALIFY provider_volume >= volume_cutoff
"""

ANOMALY_COUNTS = f"""
WITH scored AS MATERIALIZED {SCORED}
SELECT 'duplicate_submissions' AS anomaly, count(*) FILTER (duplicate_flag = 1) AS anomaly_count,
    100 * avg(duplicate_flag) AS pct_of_claims
FROM scored
UNION ALL SELECT 'upcoding', count(*) FILTER (high_amount_flag = 1), 100 * avg(high_amount_flag) FROM scored
UNION ALL SELECT 'provider_volume_outliers', count(*), NULL FROM ({PROVIDER_VOLUME_OUTLIERS})
"""

TOP_RISKY_PROVIDERS = f"""
SELECT provider_id, sum(round(risk_score * 100)) / (100 * count(*)) AS avg_risk_score,
    (row_number() OVER (ORDER BY avg_risk_score DESC, provider_id))::INT AS risk_rank
FROM {SCORED}
WHERE provider_id IS NOT NULL AND risk_score IS NOT NULL
GROUP BY provider_id
QUALIFY risk_rank <= 15
"""

PROVIDER_SIGNAL_PROFILE = f"""
SELECT provider_id, count(*) AS total_claims, sum(duplicate_flag)::BIGINT AS duplicate_claims,
    sum(high_amount_flag)::BIGINT AS high_amount_claims, sum(repeat_flag)::BIGINT AS repeat_claims,
    count(*) FILTER (duplicate_flag + high_amount_flag + repeat_flag > 1) AS multi_signal_claims,
    {sum_amounts("high_risk = 1")} AS flagged_amount
FROM {with_previous_claim(SCORED)}
WHERE provider_id IS NOT NULL
GROUP BY provider_id
"""

PROVIDER_RISK_CONCENTRATION = f"""
SELECT provider_id, row_number() OVER ranked AS provider_rank, total_claims, flagged_claims,
    {safe_ratio("sum(flagged_claims) OVER ranked", "sum(flagged_claims) OVER ()")} AS cumulative_flagged_share,
    {safe_ratio("sum(total_claims) OVER ranked", "sum(total_claims) OVER ()")} AS cumulative_claim_share
FROM (
    SELECT provider_id, count(*) AS total_claims, sum(high_risk)::BIGINT AS flagged_claims
    FROM {SCORED}
    WHERE provider_id IS NOT NULL
    GROUP BY provider_id)
WINDOW ranked AS (ORDER BY flagged_claims DESC, provider_id)
"""

PROVIDER_PRICE_INDEX = f"""
WITH with_peers AS (
    SELECT *, count(*) OVER other_providers AS peer_claims,
        ln(claim_amount) - avg(ln(claim_amount)) OVER other_providers AS excess,
        greatest(var_samp(ln(claim_amount)) OVER other_providers, 0.0001) AS peer_variance,
        count(*) OVER (PARTITION BY provider_category, drug_code, provider_id) AS own_claims
    FROM {CLAIMS}
    WHERE claim_amount > 0 AND COLUMNS(['provider_id', 'provider_category', 'drug_code']) IS NOT NULL
    WINDOW other_providers AS (
        PARTITION BY provider_category, drug_code ORDER BY provider_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT provider_id, count(*) AS compared_claims, {sum_amounts()} AS billed_amount, exp(avg(excess)) AS price_index,
    sum(excess) / sqrt(sum(peer_variance * (1 + own_claims / peer_claims))) AS price_zscore
FROM with_peers
WHERE peer_claims >= 5
GROUP BY provider_id
"""

PROVIDER_MONTHLY_SPIKES = """
WITH counts AS (
    SELECT provider_id, date_trunc('month', claim_date)::TIMESTAMP AS first_day, count(*) AS claims
    FROM claims
    WHERE provider_id IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT provider_id, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT provider_id, min(first_day) OVER () AS earliest, max(first_day) OVER () AS latest FROM counts)
)
SELECT provider_id, strftime(first_day, '%Y-%m') AS month, claim_count, avg(claim_count) OVER own AS mean_claims,
    (claim_count - mean_claims) / nullif(stddev_samp(claim_count) OVER own, 0) AS volume_zscore
FROM (SELECT *, coalesce(claims, 0) AS claim_count FROM calendar LEFT JOIN counts USING (provider_id, first_day))
WINDOW own AS (PARTITION BY provider_id)
QUALIFY claim_count >= 10 AND volume_zscore > 3 + 1e-9
"""

PROVIDER_REPEAT_RINGS = f"""
WITH RECURSIVE repeats AS (
    FROM {with_previous_claim("claims")} WHERE repeat_flag = 1 AND provider_id != previous_provider_id
), links AS (
    SELECT provider_id, partner
    FROM (
        SELECT provider_id, previous_provider_id AS partner, patient_id FROM repeats
        UNION SELECT previous_provider_id, provider_id, patient_id FROM repeats)
    GROUP BY provider_id, partner
    HAVING count(*) >= 2
), reach AS (
    SELECT provider_id, provider_id AS member FROM links
    UNION SELECT reach.provider_id, partner FROM reach JOIN links ON member = links.provider_id
)
SELECT provider_id, min(member) AS ring_id, count(*) AS ring_size, link_count
FROM reach JOIN (SELECT provider_id, count(*) AS link_count FROM links GROUP BY provider_id) USING (provider_id)
GROUP BY provider_id, link_count
"""

SCORE_DRIFT = f"""
WITH scores AS (
    SELECT provider_category, risk_score, high_risk, false AS is_new FROM {SCORED}
    UNION ALL SELECT provider_category, risk_score, high_risk, true FROM {SCORED_NEW}
), bands AS (
    SELECT provider_category, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
        avg(high_risk) FILTER (NOT is_new) AS old_flag_rate, avg(high_risk) FILTER (is_new) AS new_flag_rate,
        (count(*) FILTER (NOT is_new AND band = own_band) + 0.5) / (old_count + 5) AS old_share,
        (count(*) FILTER (is_new AND band = own_band) + 0.5) / (new_count + 5) AS new_share
    FROM (SELECT *, least(floor(risk_score / 10), 9) AS own_band, unnest(range(10)) AS band FROM scores)
    WHERE risk_score IS NOT NULL
    GROUP BY provider_category, band
)
SELECT provider_category, old_count, new_count, old_flag_rate, new_flag_rate,
    sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
FROM bands
WHERE old_count > 0 AND new_count > 0
GROUP BY ALL
"""
