"""Score drift monitoring: comparison of new claims with the audited history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, least, lit, log

BANDS = 10

_BAND_SMOOTHING = 0.5
_SIDES = ("old", "new")


def compute_score_drift(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Compute flag rates and the population stability index (PSI) for categories scored in both periods.

    Scores are bucketed into ten equal-width bands. A pseudocount of 0.5 is added to each band to
    keep the index finite when a band is empty.
    """
    bands = _band_counts(old_counts, "old").join(
        _band_counts(new_counts, "new"), ["provider_category", "band"], "full"
    )
    window = Window.partitionBy("provider_category")
    with_totals = bands.fillna(0).withColumns(
        {f"{period}_count": F.sum(period).over(window) for period in _SIDES}
    )
    empty_bands_psi = (BANDS - count("*")) * _psi_term(lit(0), lit(0))
    return (
        with_totals.where("old_count > 0 AND new_count > 0")
        .groupBy("provider_category", "old_count", "new_count")
        .agg(
            *(
                expr(f"sum({period}_flagged) / {period}_count AS {period}_flag_rate")
                for period in _SIDES
            ),
            (F.sum(_psi_term(col("old"), col("new"))) + empty_bands_psi).alias(
                "stability_index"
            ),
        )
    )


def _band_counts(score_counts: DataFrame, period: str) -> DataFrame:
    """Count scored and flagged claims per category and band. Unscored claims are not counted."""
    band = least(floor(col("risk_score") / (100 / BANDS)), lit(BANDS - 1))
    return score_counts.groupBy("provider_category", band.alias("band")).agg(
        expr(f"sum(if(risk_score IS NULL, 0, claim_count)) AS {period}"),
        expr(f"sum(claim_count * high_risk) AS {period}_flagged"),
    )


def _psi_term(old_band_count: Column, new_band_count: Column) -> Column:
    total_smoothing = _BAND_SMOOTHING * BANDS
    old_share = (old_band_count + _BAND_SMOOTHING) / (
        col("old_count") + total_smoothing
    )
    new_share = (new_band_count + _BAND_SMOOTHING) / (
        col("new_count") + total_smoothing
    )
    return (new_share - old_share) * log(new_share / old_share)
