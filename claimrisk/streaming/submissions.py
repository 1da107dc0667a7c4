"""Incremental aggregates over the intake feed, which has one row per delivery of a submission."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    struct,
    to_date,
)

from claimrisk.distributed.scratch import materialize
from claimrisk.functions.dates import month_start, format_month
from claimrisk.functions.hundredths import exact_sum, to_hundredths
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import total
from claimrisk.operators.submissions import (
    SOURCE_TYPE,
    increment_totals,
    join_latest_with_stored,
    with_retractions,
)
from claimrisk.schemas import SUBMISSIONS, build_schema
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.streaming.feed import FileStreamJob

LATE_AFTER_DAYS = 30
PERIOD_DAYS = 7

_BASELINE_INPUT_COLUMNS = ("provider_category", "claim_amount")


class SubmissionAggregator(FileStreamJob):
    """Base class for aggregates that count each submission once, despite duplicate or late deliveries.

    Unseen submissions are inserted into a ``ledger`` table, and the totals are updated from its changes.
    Duplicates within a batch are dropped map-side, so a burst of redeliveries cannot overload one task.
    """

    schema = SUBMISSIONS

    def __init__(
        self, spark: SparkSession, output: str, totals: KeyedTable, group_column: str
    ):
        super().__init__(spark, output)
        self._totals, self._about = totals, group_column
        ledger_schema = build_schema(
            "submission_id", "received_at", "claim_amount", group_column
        )
        self._ledger = KeyedTable(
            spark,
            f"{output}/ledger",
            ledger_schema,
            ("submission_id",),
            "submission_id",
        )

    @abstractmethod
    def contributions(self, submissions: DataFrame) -> DataFrame:
        """Return the increments from new submissions, in the schema of the totals table."""

    @abstractmethod
    def merged(self) -> list[Column]:
        """Return the aggregate expressions that merge a key's stored row with its increments."""

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.where(present(self._about)).select(*self._ledger.schema.names)

    def apply(self, batch: DataFrame) -> None:
        self._ledger.add_unseen(batch)
        self._totals.follow(self._ledger, self._new_totals)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _new_totals(self, submissions: DataFrame) -> DataFrame:
        increments = self.contributions(submissions)
        return (
            increments.unionByName(self._totals.read_for(increments))
            .groupBy(*self._totals.keys)
            .agg(*self.merged())
        )


class MonthlyVolumes(SubmissionAggregator):
    """Submission count, total amount and late submission count per month of service."""

    def __init__(self, spark: SparkSession, output: str):
        totals_schema = (
            "month string, submissions long, total_amount double, late_submissions long"
        )
        super().__init__(
            spark,
            output,
            KeyedTable(spark, f"{output}/months", totals_schema, ("month",)),
            "claim_date",
        )

    def contributions(self, submissions: DataFrame) -> DataFrame:
        is_late = datediff(to_date("received_at"), "claim_date") > LATE_AFTER_DAYS
        by_month = submissions.groupBy(month_start("claim_date").alias("month"))
        totals = by_month.agg(
            *_build_volume_aggregates(lit(1), "claim_amount"),
            count_if(is_late).alias("late_submissions"),
        )
        return totals.withColumn("month", format_month("month"))

    def merged(self) -> list[Column]:
        return [
            *_build_volume_aggregates("submissions", "total_amount"),
            F.sum("late_submissions").alias("late_submissions"),
        ]


class DuplicateSubmissions(SubmissionAggregator):
    """Claims submitted more than once, with their first and last submission. Redeliveries do not count."""

    def __init__(self, spark: SparkSession, output: str):
        submission_type = "struct<received_at: timestamp_ntz, submission_id: bigint, claim_amount: double>"
        submitted_schema = f"claim_id string, submission_count long, earliest {submission_type}, latest {submission_type}"
        submitted_table = KeyedTable(
            spark,
            f"{output}/submitted_claims",
            submitted_schema,
            ("claim_id",),
            "claim_id",
        )
        super().__init__(spark, output, submitted_table, "claim_id")
        resubmitted_schema = (
            "claim_id string, submission_count long, first_submission_id long, last_submission_id long,"
            " first_amount double, last_amount double"
        )
        self._resubmitted = KeyedTable(
            spark, f"{output}/resubmitted_claims", resubmitted_schema, ("claim_id",)
        )

    def contributions(self, submissions: DataFrame) -> DataFrame:
        struct_expr = "struct(received_at, submission_id, claim_amount)"
        return submissions.selectExpr(
            "claim_id",
            "1L AS submission_count",
            f"{struct_expr} AS earliest",
            f"{struct_expr} AS latest",
        )

    def merged(self) -> list[Column]:
        count = F.sum("submission_count").alias("submission_count")
        return [
            count,
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        ]

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        self._resubmitted.follow(self._totals, self._newly_resubmitted)

    def result(self) -> DataFrame:
        return self._resubmitted.read()

    @staticmethod
    def _newly_resubmitted(changes: DataFrame) -> DataFrame:
        """Return the latest row per resubmitted claim. After a restart a claim can have two; the higher count is newer."""
        latest_row = F.max(struct("submission_count", "earliest", "latest")).alias(
            "span"
        )
        return (
            changes.where("submission_count > 1")
            .groupBy("claim_id")
            .agg(latest_row)
            .selectExpr(
                "claim_id",
                "span.submission_count",
                "span.earliest.submission_id AS first_submission_id",
                "span.latest.submission_id AS last_submission_id",
                "span.earliest.claim_amount AS first_amount",
                "span.latest.claim_amount AS last_amount",
            )
        )


class ProviderVolume(SubmissionAggregator):
    """Submission count and total amount per provider over seven-day windows that slide by one day.

    Submissions are pre-aggregated by day before being exploded into their seven windows. Using dates
    rather than timestamps keeps the windows in the feed's local time, whatever the session time zone.
    """

    def __init__(self, spark: SparkSession, output: str):
        totals_schema = "provider_id string, period_start date, submissions long, total_amount double"
        periods_table = KeyedTable(
            spark,
            f"{output}/periods",
            totals_schema,
            ("provider_id", "period_start"),
            "period_start",
        )
        super().__init__(spark, output, periods_table, "provider_id")

    def contributions(self, submissions: DataFrame) -> DataFrame:
        by_day = submissions.groupBy("provider_id", to_date("received_at").alias("day"))
        period_starts = explode(
            array(*(date_sub("day", offset) for offset in range(PERIOD_DAYS)))
        )
        return (
            by_day.agg(*_build_volume_aggregates(lit(1), "claim_amount"))
            .withColumn("period_start", period_starts)
            .drop("day")
        )

    def merged(self) -> list[Column]:
        return _build_volume_aggregates("submissions", "total_amount")


class CategoryStats(FileStreamJob):
    """Claim amount baseline per category, computed over the latest submission of each claim.

    A correction retracts the claim's previous amount from its previous category. Sums are stored
    as integer cents, so retractions introduce no floating-point error.
    """

    schema = SUBMISSIONS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        value_fields = "provider_category string, claim_amount double"
        claims_schema = f"claim_id string, source {SOURCE_TYPE}, {value_fields}, replaced struct<{value_fields}>"
        baselines_schema = (
            "provider_category string, claim_count long, amounts long, cents decimal(38,0), squares decimal(38,0),"
            " cat_mean double, cat_std double"
        )
        self._claims = KeyedTable(
            spark, f"{output}/latest_claims", claims_schema, ("claim_id",), "claim_id"
        )
        self._baselines = KeyedTable(
            spark, f"{output}/baselines", baselines_schema, ("provider_category",)
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.where(present("claim_id")).select(
            "claim_id", "received_at", "submission_id", *_BASELINE_INPUT_COLUMNS
        )

    def result(self) -> DataFrame:
        non_empty_baselines = self._baselines.read().where("claim_count > 0")
        return non_empty_baselines.select(
            "provider_category", "claim_count", "cat_mean", "cat_std"
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert newer submissions and update the baselines. Replays and redeliveries are not newer, so they are no-ops."""
        submissions = materialize(batch)
        joined = join_latest_with_stored(
            submissions, self._claims.read_for(submissions), _BASELINE_INPUT_COLUMNS
        )
        replaced_expr = "if(stored IS NULL, NULL, struct(stored.provider_category, stored.claim_amount)) AS replaced"
        self._claims.upsert(
            joined.where("is_newer").selectExpr("claim_id", "latest.*", replaced_expr)
        )
        self._baselines.follow(self._claims, self._new_baselines)

    def _new_baselines(self, changes: DataFrame) -> DataFrame:
        sign = col("sign")
        cents = to_hundredths(col("claim_amount")).cast("long").cast("decimal(38,0)")
        increments = (
            with_retractions(changes)
            .where(present("provider_category"))
            .groupBy("provider_category")
            .agg(
                F.sum(sign).alias("claim_count"),
                total(sign, where=cents.isNotNull()).alias("amounts"),
                total(sign * cents).alias("cents"),
                total(sign * cents * cents).alias("squares"),
            )
        )
        return increment_totals(
            materialize(increments), self._baselines.read(), "provider_category"
        ).selectExpr(
            "*",
            "try_divide(double(cents), 100 * amounts) AS cat_mean",
            "sqrt(try_divide(double(amounts * squares - cents * cents), amounts * (amounts - 1D))) / 100 AS cat_std",
        )


def _build_volume_aggregates(
    count_column: Column | str, amount_column: str
) -> list[Column]:
    return [
        F.sum(count_column).alias("submissions"),
        exact_sum(col(amount_column)).alias("total_amount"),
    ]
