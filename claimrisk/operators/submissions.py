"""Upsert submissions from the intake feed into the claims table.

Each submission is a full claim record. The latest one is kept, ordered by ``received_at`` and then
``submission_id``. A stored row records its source submission, so late-arriving data cannot
overwrite a newer record. It also keeps its previous values in ``replaced``, so that totals can be
updated incrementally.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, expr, lit, struct, when

from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.scratch import stash
from claimrisk.distributed.skew import HotKeys
from claimrisk.distributed.windows import (
    group_sum,
    over_slices,
    over_window,
    lag_struct,
    running_sum,
)
from claimrisk.functions.nulls import present
from claimrisk.operators.scoring import SCORING_INPUT_COLUMNS, fit_baseline
from claimrisk.schemas import CLAIMS, LABEL

_ARRIVAL_ORDER_COLUMNS = ("received_at", "submission_id")
_RECORD_STRING_COLUMNS = (
    "provider_id",
    "provider_category",
    "drug_code",
    "patient_id",
    "region",
)
RECORD_COLUMNS = (*_RECORD_STRING_COLUMNS, "claim_amount", "claim_date")

SOURCE_TYPE = "struct<received_at: timestamp_ntz, submission_id: bigint>"
_REPLACED_TYPE = "struct<claim_date: date, claim_amount: double>"
MERGE_METADATA_SCHEMA = (
    f"change_type string, source {SOURCE_TYPE}, replaced {_REPLACED_TYPE}"
)

# SQL expression for each column of a merged claim, evaluated on the output of ``join_latest_with_stored``.
_MERGE_EXPRESSIONS = {
    "claim_id": "claim_id",
    **{
        name: f"if(is_newer, latest.{name}, stored.{name})"
        for name in (*RECORD_COLUMNS, "source")
    },
    "submission_count": """CASE
        WHEN latest IS NULL THEN stored.submission_count
        WHEN stored IS NULL THEN submissions
        ELSE submissions + coalesce(stored.submission_count, 1) END""",
    LABEL: f"stored.{LABEL}",
    "change_type": """CASE
        WHEN latest IS NULL THEN stored.change_type
        WHEN stored IS NULL OR stored.change_type = 'inserted' THEN 'inserted'
        ELSE 'updated' END""",
    "replaced": "if(stored IS NULL, NULL, struct(stored.claim_date, stored.claim_amount))",
}


def with_default_merge_metadata(claims: DataFrame) -> DataFrame:
    """Add the ``MERGE_METADATA_SCHEMA`` columns, with defaults for claims that have no submissions applied."""
    return claims.selectExpr(
        "*",
        "'kept' AS change_type",
        f"CAST(NULL AS {SOURCE_TYPE}) AS source",
        f"CAST(NULL AS {_REPLACED_TYPE}) AS replaced",
    )


def join_latest_with_stored(
    submissions: DataFrame, stored: DataFrame, fields: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return each submitted claim's ``submissions`` count, ``latest`` submission and ``stored`` row.

    The last two are structs. ``is_newer`` is true if the latest submission supersedes the stored row.
    A full join also returns stored claims that have no submissions.
    """
    record = struct(struct("received_at", "submission_id").alias("source"), *fields)
    latest_submissions = (
        submissions.where(present("claim_id"))
        .groupBy("claim_id")
        .agg(count("*").alias("submissions"), F.max(record).alias("latest"))
    )
    stored_row = struct(*stored.drop("claim_id").columns).alias("stored")
    is_newer = expr(
        "latest IS NOT NULL AND (stored.source IS NULL OR latest.source > stored.source)"
    )
    return latest_submissions.join(
        stored.select("claim_id", stored_row), "claim_id", how
    ).withColumn("is_newer", is_newer)


def apply_submissions(stored: DataFrame, new_submissions: DataFrame) -> DataFrame:
    """Return the merged row for each claim in ``new_submissions``, which must be deduplicated and not yet applied."""
    # A row with no source submission is always overwritten, so null its string columns to reduce shuffle size.
    masked_string_cols = {
        name: when(col("source").isNotNull(), col(name))
        for name in _RECORD_STRING_COLUMNS
    }
    joined = join_latest_with_stored(
        new_submissions, stored.withColumns(masked_string_cols), RECORD_COLUMNS
    )
    return joined.selectExpr(*_merge_select_exprs(*stored.columns))


def merge_submissions(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert all submissions into ``claims``, which may have any subset of columns that includes ``claim_id``."""
    return _full_join_submissions(claims, submissions).selectExpr(
        *_merge_select_exprs(*claims.columns)
    )


def build_version_history(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each claim version's validity period, values and changed fields.

    A claim's records are its row in ``claims`` followed by its submissions in arrival order. A record
    starts a new version if it is the first or differs from the previous record.
    """
    fields = [name for name in CLAIMS.names if name in RECORD_COLUMNS]
    deduplicated = (
        submissions.where(present("claim_id"))
        .select("claim_id", *_ARRIVAL_ORDER_COLUMNS, *fields)
        .distinct()
    )
    records = claims.select("claim_id", *fields).unionByName(
        deduplicated, allowMissingColumns=True
    )
    changed_names = (
        when(~col(name).eqNullSafe(col("before")[name]), name) for name in fields
    )
    changed_fields = when(present("before"), concat_ws("+", *changed_names))

    def build_versions(
        apply_window: Callable[..., DataFrame], df: DataFrame
    ) -> DataFrame:
        with_previous = apply_window(
            df, ["claim_id"], _ARRIVAL_ORDER_COLUMNS, before=lag_struct(*fields)
        )
        version_starts = with_previous.withColumn(
            "changed_fields", changed_fields
        ).where("changed_fields IS DISTINCT FROM ''")
        one = lit(1)
        newest_first = [desc(name) for name in _ARRIVAL_ORDER_COLUMNS]
        window_exprs = {
            "later": running_sum(one),
            "versions": group_sum(one),
            "successor": lag_struct("received_at"),
        }
        return apply_window(
            version_starts.drop("before"), ["claim_id"], newest_first, **window_exprs
        )

    hot_keys = HotKeys.find(submissions, ["claim_id"])
    return hot_keys.route(
        records,
        partial(build_versions, over_window),
        partial(build_versions, over_slices),
    ).selectExpr(
        "claim_id",
        "versions - later + 1 AS version",
        "submission_id",
        "received_at AS valid_from",
        "successor.received_at AS valid_to",
        *fields,
        "changed_fields",
    )


def with_retractions(changed_rows: DataFrame) -> DataFrame:
    """Expand changed rows into changelog entries with a ``sign``: 1 for new values, -1 for replaced values."""
    fields = ", ".join(changed_rows.schema["replaced"].dataType.names)
    entries = changed_rows.selectExpr(
        f"stack(2, 1, struct({fields}), -1, replaced) AS (sign, entry)"
    )
    return entries.where(present("entry")).select("sign", "entry.*")


def increment_totals(increments: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Return updated totals for only the keys in ``increments``. All its non-key columns must be additive."""
    previous_totals = totals.select(*increments.columns).join(
        increments, key, "left_semi"
    )
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in previous_totals.drop(key).schema
    )
    return previous_totals.union(increments).groupBy(key).agg(*sums)


def find_flag_changes(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the claims whose ``high_risk`` flag changes when the submissions are merged.

    Separate baselines are fitted before and after the merge, so flags can change on unmodified claims
    too. A single join puts a claim's old and new values in one row, which is scored against both.
    """
    old_values_expr = f"struct({', '.join(f'stored.{name}' for name in SCORING_INPUT_COLUMNS)}) AS earlier"
    joined = _full_join_submissions(
        claims.select("claim_id", *SCORING_INPUT_COLUMNS), submissions
    )
    merged = stash(
        joined.selectExpr(
            *_merge_select_exprs("claim_id", "change_type", *SCORING_INPUT_COLUMNS),
            old_values_expr,
        )
    )

    old_baseline, new_baseline = run_concurrently(
        claims.sparkSession, lambda: fit_baseline(claims), lambda: fit_baseline(merged)
    )
    rescored = new_baseline.assess(merged).selectExpr(
        "claim_id",
        "change_type",
        "risk_score AS new_score",
        "high_risk AS new_flag",
        "earlier.*",
    )
    return (
        old_baseline.assess(rescored)
        .where("high_risk != new_flag")
        .selectExpr(
            "claim_id",
            "if(new_flag = 1, 'entered', 'left') AS movement",
            "change_type",
            "risk_score AS old_score",
            "new_score",
        )
    )


def _full_join_submissions(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    fields = [name for name in claims.columns if name in RECORD_COLUMNS]
    deduplicated = submissions.select(
        *_ARRIVAL_ORDER_COLUMNS, "claim_id", *fields
    ).distinct()
    return join_latest_with_stored(
        deduplicated, with_default_merge_metadata(claims), fields, "full"
    )


def _merge_select_exprs(*columns: str) -> list[str]:
    return [f"{_MERGE_EXPRESSIONS[name]} AS {name}" for name in columns]
