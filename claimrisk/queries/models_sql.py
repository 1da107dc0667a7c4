"""DuckDB reference query for the classifier input. Results that need a fitted model have no SQL equivalent."""

from claimrisk.queries.scores_sql import SCORED


def _standardize(feature: str) -> str:
    value = f"coalesce({feature}, 0)"
    return f"({value} - avg({value}) OVER ()) / coalesce(nullif(stddev_pop({value}) OVER (), 0), 1)"


MODEL_FEATURE_TABLE = f"""
SELECT claim_id, {_standardize("duplicate_flag")} AS duplicate_scaled, {_standardize("high_amount_flag")} AS high_amount_scaled,
    {_standardize("amount_zscore")} AS amount_scaled, {_standardize("provider_volume_zscore")} AS volume_scaled,
    is_fraud_ground_truth, count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud_ground_truth)) AS class_weight
FROM {SCORED}
"""
