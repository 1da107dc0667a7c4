"""Join results from an external screening service to the claims.

The service's file can contain duplicate rows and ids. These must not duplicate claims or cause join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from claimrisk.distributed.skew import salted_join
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag
from claimrisk.operators.metrics import with_unit_claim_count
from claimrisk.schemas import LABEL


def mark_screened(scored: DataFrame, screened: DataFrame) -> DataFrame:
    """Return each claim's screening status and both risk flags; it needs review if either flag is set."""
    screening_flags = screened.groupBy("claim_id").agg(
        F.max(as_flag(col("flagged_high_risk") == 1)).alias("verdict")
    )
    screening_flag = col("verdict")
    return scored.join(screening_flags, "claim_id", "left").select(
        "claim_id",
        as_flag(screening_flag.isNotNull()).alias("screened"),
        as_flag(screening_flag == 1).alias("screen_flag"),
        "high_risk",
        greatest(screening_flag, col("high_risk")).alias("needs_review"),
    )


def count_screening_results_by_label(
    screened: DataFrame, claims: DataFrame, result_col: str
) -> DataFrame:
    """Join screening rows with a non-null ``result_col`` to their claim's label, each with a count of 1."""
    results = screened.select("claim_id", result_col).where(
        present("claim_id", result_col)
    )
    return with_unit_claim_count(
        salted_join(results, claims.select("claim_id", LABEL), ["claim_id"], "inner")
    )
