"""Incrementally update the claims table and its monthly totals from the intake feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import materialize
from claimrisk.functions.dates import month_start, format_month
from claimrisk.functions.hundredths import to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import total
from claimrisk.operators.submissions import (
    MERGE_METADATA_SCHEMA,
    increment_totals,
    apply_submissions,
    with_default_merge_metadata,
    build_version_history,
    with_retractions,
)
from claimrisk.plans.publishing import open_output_version, write_parquet
from claimrisk.schemas import CLAIMS, SUBMISSIONS
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.sources.tables import read_table

_TOTALS_SCHEMA = "month date, claims long, cents double"


class ClaimStore:
    """A directory with a submissions ``ledger``, ``quarantine``, ``claims``, ``monthly_totals`` and ``opening_totals``.

    The ledger deduplicates redelivered submissions. The claims and quarantine tables are updated
    incrementally from the ledger, and the totals from the claims. Each step commits independently
    and checkpoints its progress, so rerunning an interrupted job completes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", SUBMISSIONS, ("submission_id",)
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SUBMISSIONS, ("submission_id",)
        )
        self.claims = KeyedTable(
            spark,
            f"{folder}/claims",
            f"{CLAIMS.toDDL()}, {MERGE_METADATA_SCHEMA}",
            ("claim_id",),
        )
        self.totals = KeyedTable(
            spark, f"{folder}/monthly_totals", _TOTALS_SCHEMA, ("month",)
        )
        self.opening_totals = KeyedTable(
            spark, f"{folder}/opening_totals", _TOTALS_SCHEMA, ("month",)
        )

    def start_from(self, claims: DataFrame) -> None:
        """Initialize the claims and opening totals tables from ``claims``, skipping any that already exist."""
        if not self.claims.exists():
            self.claims.upsert(with_default_merge_metadata(claims))
        if not self.opening_totals.exists():
            self.opening_totals.upsert(_compute_monthly_increments(self.claims.read()))

    def record(self, submissions: DataFrame) -> None:
        """Insert submissions that are not already in the ledger."""
        self.ledger.add_unseen(submissions)

    def merge(self) -> DataFrame:
        """Apply the recorded submissions, and return all claims with their ``change_type``."""
        key_search = None

        def build_upserts(new_submissions: DataFrame) -> DataFrame:
            nonlocal key_search
            key_search = self.claims.search(new_submissions)
            return apply_submissions(
                self.claims.read_for(new_submissions, search=key_search),
                new_submissions,
            )

        run_concurrently(
            self._spark,
            lambda: self.claims.follow(self.ledger, build_upserts),
            lambda: self.quarantine.follow(
                self.ledger, lambda df: df.where(col("claim_id").isNull())
            ),
        )
        return self.claims.read(key_search).select(*CLAIMS.names, "change_type")

    def refresh_totals(self) -> DataFrame:
        """Update the old and new months of each changed claim, and return the totals for all months."""
        self.totals.follow(
            self.claims,
            lambda df: increment_totals(
                _compute_monthly_increments(df), self.totals.read(), "month"
            ),
        )
        return self.totals.read()


def upsert_submissions(
    spark: SparkSession, claims: str, submissions: str, output: str
) -> DataFrame:
    """Merge submissions into the store at ``output``, initializing it from ``claims`` if needed."""
    return _build_claim_store(spark, claims, submissions, output).merge()


def refresh_monthly_totals(
    spark: SparkSession, claims: str, submissions: str, output: str
) -> DataFrame:
    """Merge submissions, update the stored monthly totals, and return each month's opening and current totals."""
    store = _build_claim_store(spark, claims, submissions, output)
    store.merge()
    snapshots = (
        totals.selectExpr(
            "month", f"claims AS claims_{suffix}", f"cents / 100 AS amount_{suffix}"
        )
        for suffix, totals in (
            ("before", store.opening_totals.read()),
            ("after", store.refresh_totals()),
        )
    )
    comparison_df = (
        DataFrame.join(*snapshots, on="month", how="full")
        .fillna(0)
        .where("claims_before + claims_after > 0")
    )
    return comparison_df.select(
        format_month("month").alias("month"),
        "claims_before",
        "claims_after",
        "amount_before",
        "amount_after",
    )


def record_claim_history(
    spark: SparkSession, claims: str, submissions: str, output: str
) -> DataFrame:
    """Write the full version history of each claim as Parquet, so that changes from resubmissions can be audited."""
    with open_output_version(spark, output, claims, submissions) as version:
        history_df = build_version_history(
            read_table(spark, claims, CLAIMS),
            read_table(spark, submissions, SUBMISSIONS),
        )
        return write_parquet(history_df, version.path)


def _build_claim_store(
    spark: SparkSession, claims: str, submissions: str, output: str
) -> ClaimStore:
    store = ClaimStore(spark, output)
    run_concurrently(
        spark,
        lambda: store.start_from(read_table(spark, claims, CLAIMS, single_pass=True)),
        lambda: store.record(read_table(spark, submissions, SUBMISSIONS)),
    )
    return store


def _compute_monthly_increments(changes_df: DataFrame) -> DataFrame:
    deltas_df = with_retractions(changes_df).where(present("claim_date"))
    return materialize(
        deltas_df.groupBy(month_start("claim_date").alias("month")).agg(
            F.sum("sign").alias("claims"),
            total(col("sign") * to_hundredths(col("claim_amount"))).alias("cents"),
        )
    )
