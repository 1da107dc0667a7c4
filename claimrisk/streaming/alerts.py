"""Streaming alerts on incoming claims. Alerts are upserted by claim ID, so replaying a batch adds no duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import materialize
from claimrisk.operators.repeats import (
    REPEAT_DAYS,
    SERIES,
    has_series_keys,
    with_previous_claim,
)
from claimrisk.operators.scoring import Baseline
from claimrisk.schemas import NEW_CLAIMS, build_schema
from claimrisk.sources.keyed_table import KeyedTable
from claimrisk.sources.pruning import build_date_window_filter
from claimrisk.streaming.feed import FileStreamJob

_REVIEW_ALERTS_SCHEMA = build_schema(
    "claim_id",
    "provider_id",
    "provider_category",
    "claim_date",
    "claim_amount",
    "risk_score",
)
_SERIES_CLAIMS_SCHEMA = build_schema("claim_id", *SERIES, "claim_date")


class ReviewAlerts(FileStreamJob):
    """Emit an alert for each incoming claim that a frozen baseline scores as high risk.

    The baseline and provider lookup sizes are computed once. Each micro-batch is scored as a static
    DataFrame, so skewed provider keys can be detected and salted when the lookup is too large to broadcast.
    """

    schema = NEW_CLAIMS

    def __init__(
        self, spark: SparkSession, output: str, baseline: Baseline, providers: DataFrame
    ):
        super().__init__(spark, output)
        self._baseline = baseline.for_flagging()
        self._register = Lookup.of(providers, "provider_id")
        self._alerts = KeyedTable(
            spark, f"{output}/alerts", _REVIEW_ALERTS_SCHEMA, ("claim_id",)
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop(*SERIES, "region")

    def result(self) -> DataFrame:
        return self._alerts.read()

    def apply(self, batch: DataFrame) -> None:
        scored_df = self._baseline.score(self._register.attach(batch))
        self._alerts.upsert(
            scored_df.where(col("high_risk") == 1)
            .select(*_REVIEW_ALERTS_SCHEMA.names)
            .distinct()
        )


class RepeatAlerts(FileStreamJob):
    """Emit an alert for each claim within seven days of a previous claim for the same patient and drug.

    A late-arriving claim can turn an already processed claim into a repeat, or become its predecessor.
    It can only narrow a gap, so alerts are inserted and updated but never retracted. Processed claims
    are stored in a table rather than in per-key streaming state, which one high-volume patient could outgrow.
    """

    schema = NEW_CLAIMS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        alert_schema = (
            f"{_SERIES_CLAIMS_SCHEMA.toDDL()}, previous_claim_id string, days_since int"
        )
        self._alerts = KeyedTable(
            spark, f"{output}/alerts", alert_schema, ("claim_id",)
        )
        self._seen = KeyedTable(
            spark,
            f"{output}/seen_claims",
            _SERIES_CLAIMS_SCHEMA,
            ("claim_id",),
            "claim_date",
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_series_keys()).select(*_SERIES_CLAIMS_SCHEMA.names)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def apply(self, batch: DataFrame) -> None:
        incoming_df = materialize(batch.distinct())
        claims_df = incoming_df.withColumn("is_new", lit(True))
        if self._seen.exists():
            claims_df = materialize(
                claims_df.unionByName(
                    self._neighbours(incoming_df).withColumn("is_new", lit(False))
                )
            )
        affected_df = with_previous_claim(claims_df, also=["is_new"]).where(
            "repeat_flag = 1 AND (is_new OR previous_is_new)"
        )
        self._alerts.upsert(
            affected_df.select(
                *_SERIES_CLAIMS_SCHEMA.names, "previous_claim_id", "days_since"
            )
        )
        self._seen.upsert(incoming_df)

    def _neighbours(self, incoming_df: DataFrame) -> DataFrame:
        """Return stored claims for the same patient and drug, from the date ranges that incoming claims can affect."""
        date_filter = build_date_window_filter(incoming_df, "claim_date", REPEAT_DAYS)
        return self._seen.read_for(incoming_df, SERIES, date_filter).join(
            incoming_df, "claim_id", "left_anti"
        )
