"""Path resolution and loaders for a query's input tables."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimrisk import schemas
from claimrisk.distributed.scratch import get_scratch_root
from claimrisk.plans.inputs import read_new_claims
from claimrisk.sources.tables import read_table

TABLE_SCHEMAS = {
    "claims": schemas.CLAIMS,
    "new_claims": schemas.NEW_CLAIMS,
    "providers": schemas.PROVIDERS,
    "claim_submissions": schemas.SUBMISSIONS,
    "claim_csv_lines": schemas.CSV_LINES,
    "screened_claims": schemas.SCREENED_CLAIMS,
    "processed_claims": schemas.PROCESSED_CLAIMS,
}


@dataclass(frozen=True)
class DataFolder:
    """A directory containing each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``. Queries never write to it."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.root}/{table}.parquet"

    def output(self, name: str) -> str:
        """Return the shared scratch path for a named output, scoped to this application and input directory."""
        root_hash = hashlib.sha256(str(self.root).encode()).hexdigest()[:12]
        return f"{get_scratch_root(self.spark)}/outputs-{root_hash}/{name}"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate it against its schema in ``TABLE_SCHEMAS``."""
    return read_table(
        spark, DataFolder(spark, data_dir).path(table), TABLE_SCHEMAS[table]
    )


def load_new_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new claims, enriched with the category from the provider registry."""
    data = DataFolder(spark, data_dir)
    return read_new_claims(spark, data.path("new_claims"), data.path("providers"))
