"""Calibration of risk scores to fraud probabilities, and the resulting financial exposure."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from claimrisk.distributed.scratch import materialize
from claimrisk.functions.hundredths import exact_sum
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import number, total
from claimrisk.operators.effectiveness import count_frauds_by_score
from claimrisk.schemas import LABEL


class IsotonicCalibration:
    """The best-fitting non-decreasing mapping from risk score to fraud probability.

    It is fitted on one row per distinct score, so on at most 10,001 rows.
    """

    def __init__(self, score_counts: DataFrame):
        self._scores = materialize(
            count_frauds_by_score(score_counts.where(present("risk_score", LABEL)))
        )
        rates = self._scores.withColumn("rate", col("fraud_count") / col("claim_count"))
        isotonic = IsotonicRegression(
            featuresCol="risk_score",
            labelCol="rate",
            weightCol="claim_count",
            predictionCol="fraud_probability",
        )
        self._model = None if rates.isEmpty() else isotonic.fit(rates)

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add ``fraud_probability``, interpolated between audited scores; null without a score or audit data."""
        if self._model is None:
            return scored.withColumn("fraud_probability", number(None))
        return self._model.transform(scored)

    def table(self) -> DataFrame:
        """Return the claim count, fraud count and calibrated probability for each audited score."""
        return self.apply(self._scores)


def fraud_exposure(calibrated: DataFrame) -> DataFrame:
    """Compute the expected fraud count and expected fraudulent amount for each provider.

    ``unflagged_exposure`` is the part of that amount on claims not flagged for deep review. Reversals
    carry no exposure, and claims with a null probability do not contribute to the expected values.
    """
    amount = col("claim_amount")
    probability = col("fraud_probability")
    is_paid = amount > 0
    return (
        calibrated.where(present("provider_id"))
        .groupBy("provider_id")
        .agg(
            count("*").alias("total_claims"),
            count(probability).alias("rated_claims"),
            exact_sum(amount, where=is_paid).alias("billed_amount"),
            total(probability).alias("expected_frauds"),
            total(probability * amount, where=is_paid).alias("exposure"),
            total(probability * amount, where=is_paid & (col("high_risk") == 0)).alias(
                "unflagged_exposure"
            ),
        )
    )
