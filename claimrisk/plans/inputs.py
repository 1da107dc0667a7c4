"""Readers for job inputs that need preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators.quality import with_provider_category
from claimrisk.operators.scoring import Baseline, fit_baseline
from claimrisk.plans.artifacts import has_baseline, load_baseline
from claimrisk.schemas import (
    CLAIMS,
    NEW_CLAIMS,
    PROVIDERS,
    SCORE_COLUMNS,
    SCORED_CLAIMS,
)
from claimrisk.sources.tables import StoredTable, read_table
from claimrisk.sources.versions import find_version_for_path


def read_new_claims(
    spark: SparkSession, new_claims_path: str, providers_path: str
) -> DataFrame:
    """Read unlabelled claims and enrich them with the category from the providers table."""
    return with_provider_category(
        read_table(spark, new_claims_path, NEW_CLAIMS),
        read_table(spark, providers_path, PROVIDERS),
    )


class LabelledClaims:
    """A table of labelled claims that may already include scores.

    Callers that do not need scores should use ``rows`` directly to avoid the scoring joins.
    """

    def __init__(self, spark: SparkSession, path: str):
        table = StoredTable(spark, path)
        self.has_scores = table.has_columns(SCORE_COLUMNS)
        self.rows = table.read(SCORED_CLAIMS if self.has_scores else CLAIMS)
        self._made_by = find_version_for_path(spark, path) if self.has_scores else None

    def baseline(self) -> Baseline:
        """Load the baseline saved with the scores, or fit one with the default rules if there is none."""
        spark = self.rows.sparkSession
        if self._made_by and has_baseline(spark, self._made_by.path):
            return load_baseline(spark, self._made_by.path)
        return fit_baseline(self.rows.select(*CLAIMS.names))
