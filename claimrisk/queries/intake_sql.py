"""DuckDB reference SQL for the queries in ``intake``."""

from claimrisk.queries.scores_sql import (
    CLAIMS,
    sum_amounts,
    safe_ratio,
    scored,
    nan_to_null,
)
from claimrisk.schemas import CLAIMS as CLAIM_SCHEMA
from claimrisk.schemas import SCORE_COLUMNS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_SPLIT_LINES_CTE = f"""
split_lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)+') AND line_text != '' THEN [
            if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},')]
        END AS fields
    FROM claim_csv_lines
), headers AS (
    SELECT file_name, fields AS header FROM split_lines WHERE is_header
), data_lines AS (
    SELECT line_id, file_name, line_text, header,
        [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN fields] AS fields
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text != ''
)"""

_VALIDATED_LINES = f"""(
    WITH {_SPLIT_LINES_CTE}
    SELECT line_id, file_name, line_text,
        {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in CLAIM_SCHEMA.names)},
        CASE
            WHEN list_sort([name FOR name IN header IF name IN {CLAIM_SCHEMA.names}])
                IS DISTINCT FROM {sorted(CLAIM_SCHEMA.names)} THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN claim_id IS NULL THEN 'missing_id'
            WHEN NOT regexp_full_match(claim_amount, '-?[0-9]+([.][0-9]+)?') THEN 'bad_amount'
            WHEN length(claim_date) != 10 OR try_cast(claim_date AS DATE)::VARCHAR IS DISTINCT FROM claim_date
                THEN 'bad_date'
            WHEN NOT regexp_full_match(submission_count, '[0-9]{{1,18}}') THEN 'bad_count'
            WHEN coalesce(is_fraud_ground_truth, '') NOT IN ('0', '1') THEN 'bad_label'
        END AS reason
    FROM data_lines)"""

LOAD_CLAIMS_CSV = f"""
SELECT line_id, claim_id, provider_id, provider_category, drug_code, claim_amount::DOUBLE AS claim_amount,
    claim_date::DATE AS claim_date, patient_id, submission_count::BIGINT AS submission_count, region,
    is_fraud_ground_truth::INT AS is_fraud_ground_truth
FROM {_VALIDATED_LINES}
WHERE reason IS NULL
"""

CLAIMS_CSV_REJECTS = f"SELECT line_id, file_name, reason, line_text FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"

INFER_CSV_COLUMN_TYPES = f"""
WITH {_SPLIT_LINES_CTE}, header_fields AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_position, unnest(header) AS column_name
    FROM headers
), cells AS (
    SELECT file_name, column_position, column_name, line_id, fields[column_position] AS value
    FROM header_fields LEFT JOIN (FROM data_lines WHERE len(fields) = len(header)) USING (file_name)
)
SELECT file_name, column_position, column_name,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count, count(line_id) - count(value) AS null_count
FROM cells
GROUP BY file_name, column_position, column_name
"""

EXPORT_CLAIMS_BY_DATE = f"""
SELECT *, row_number() OVER (ORDER BY claim_date NULLS LAST, claim_id) AS row_position FROM {CLAIMS}
"""

CLAIMS_QUALITY_REPORT = f"""
WITH counts AS (
    SELECT count(*) AS claims,
        {", ".join(f"count(*) - count(claim.{name}) AS missing_{name}" for name in CLAIM_SCHEMA.names)},
        count(*) FILTER (claim_amount <= 0) AS amount_not_positive,
        count(*) FILTER (submission_count < 1) AS count_below_one,
        count(claim.provider_id) - count(providers.provider_id) AS unlisted_provider,
        count(*) FILTER (claim.provider_category != providers.provider_category) AS category_mismatch
    FROM {CLAIMS} AS claim LEFT JOIN providers ON claim.provider_id = providers.provider_id
)
SELECT check_name, failed_claims, {safe_ratio("failed_claims", "claims")} AS failed_share
FROM counts UNPIVOT (failed_claims FOR check_name IN (COLUMNS(* EXCLUDE claims)))
"""

PROVIDER_CATEGORY_MISMATCHES = """
SELECT claims.provider_id, claims.provider_category AS claimed_category,
    providers.provider_category AS listed_category,
    CASE
        WHEN providers.provider_id IS NULL THEN 'unlisted'
        WHEN providers.provider_category IS NULL THEN 'no_category'
        ELSE 'different'
    END AS problem,
    count(*) AS claim_count
FROM claims LEFT JOIN providers ON claims.provider_id = providers.provider_id
WHERE claims.provider_id IS NOT NULL AND claims.provider_category IS NOT NULL
    AND claims.provider_category IS DISTINCT FROM providers.provider_category
GROUP BY ALL
"""

SUBMISSIONS = f"(SELECT DISTINCT * FROM {nan_to_null('claim_submissions')})"

LATEST_SUBMISSIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS submissions
    FROM {SUBMISSIONS}
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, submission_id DESC) = 1)"""

UPSERT_CLAIM_SUBMISSIONS = f"""
SELECT *, 'kept' AS change_type FROM {CLAIMS} ANTI JOIN claim_submissions USING (claim_id)
UNION ALL BY NAME
SELECT latest.* EXCLUDE (submission_id, received_at, submissions),
    submissions + if(claims.claim_id IS NULL, 0, coalesce(claims.submission_count, 1)) AS submission_count,
    claims.is_fraud_ground_truth, if(claims.claim_id IS NULL, 'inserted', 'updated') AS change_type
FROM {LATEST_SUBMISSIONS} AS latest LEFT JOIN claims ON latest.claim_id = claims.claim_id
"""

REFRESH_MONTHLY_TOTALS = f"""
SELECT strftime(claim_date, '%Y-%m') AS month,
    count(*) FILTER (NOT merged) AS claims_before, count(*) FILTER (merged) AS claims_after,
    {sum_amounts("NOT merged")} AS amount_before, {sum_amounts("merged")} AS amount_after
FROM (
    SELECT claim_date, claim_amount, false AS merged FROM {CLAIMS}
    UNION ALL
    SELECT claim_date, claim_amount, true FROM ({UPSERT_CLAIM_SUBMISSIONS}))
WHERE claim_date IS NOT NULL
GROUP BY month
"""

RESCORE_AFTER_UPSERT = f"""
SELECT claim_id, if(rescored.high_risk = 1, 'entered', 'left') AS movement, change_type,
    earlier.risk_score AS old_score, rescored.risk_score AS new_score
FROM {scored(f"({UPSERT_CLAIM_SUBMISSIONS})")} AS rescored LEFT JOIN {scored(CLAIMS)} AS earlier USING (claim_id)
WHERE rescored.high_risk != coalesce(earlier.high_risk, 0)
"""

_VERSIONED_COLUMNS = (
    "provider_id",
    "provider_category",
    "drug_code",
    "claim_amount",
    "claim_date",
    "patient_id",
    "region",
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER arrival, '{name}', NULL)"
    for name in _VERSIONED_COLUMNS
)
_ARRIVAL_WINDOW = (
    "arrival AS (PARTITION BY claim_id ORDER BY received_at NULLS FIRST, submission_id)"
)

CLAIM_VERSION_HISTORY = f"""
WITH compared AS (
    SELECT *, if(row_number() OVER arrival = 1, NULL, concat_ws('+', {_CHANGED_COLUMN_EXPRS})) AS changed_fields
    FROM (FROM {CLAIMS} UNION ALL BY NAME FROM {SUBMISSIONS} WHERE claim_id IS NOT NULL)
    WINDOW {_ARRIVAL_WINDOW}
)
SELECT claim_id, row_number() OVER arrival AS version, submission_id, received_at AS valid_from,
    lead(received_at) OVER arrival AS valid_to, {", ".join(_VERSIONED_COLUMNS)}, changed_fields
FROM compared
WHERE changed_fields IS DISTINCT FROM ''
WINDOW {_ARRIVAL_WINDOW}
"""

SCORE_CSV_FILES = f"""
SELECT line_id, file_name, claim_id, provider_id, provider_category, claim_amount, {", ".join(SCORE_COLUMNS)}
FROM {scored(f"({LOAD_CLAIMS_CSV})")} JOIN claim_csv_lines USING (line_id)
"""
