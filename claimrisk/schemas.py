"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LABEL = "is_fraud_ground_truth"

# A column has the same type in every table that contains it.
COLUMN_TYPES: dict[str, DataType] = {
    "claim_id": StringType(),
    "provider_id": StringType(),
    "provider_category": StringType(),
    "drug_code": StringType(),
    "claim_amount": DoubleType(),
    "claim_date": DateType(),
    "patient_id": StringType(),
    "submission_count": LongType(),
    "region": StringType(),
    LABEL: IntegerType(),
    "duplicate_flag": IntegerType(),
    "cat_mean": DoubleType(),
    "cat_std": DoubleType(),
    "amount_zscore": DoubleType(),
    "high_amount_flag": IntegerType(),
    "provider_volume": LongType(),
    "provider_volume_zscore": DoubleType(),
    "risk_score": DoubleType(),
    "high_risk": IntegerType(),
    "flagged_high_risk": IntegerType(),
    "upcoding_score": DoubleType(),
    "is_flagged": IntegerType(),
    "submission_id": LongType(),
    "received_at": TimestampNTZType(),
    "line_id": LongType(),
    "file_name": StringType(),
    "line_text": StringType(),
}


def build_schema(*names: str) -> StructType:
    """Build a schema from column names, looking up their types in ``COLUMN_TYPES``."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in names])


UNLABELLED_CLAIMS = build_schema(
    "claim_id",
    "provider_id",
    "provider_category",
    "drug_code",
    "claim_amount",
    "claim_date",
    "patient_id",
    "submission_count",
    "region",
)
CLAIMS = build_schema(*UNLABELLED_CLAIMS.names, LABEL)
NEW_CLAIMS = build_schema(
    *(name for name in UNLABELLED_CLAIMS.names if name != "provider_category")
)
PROVIDERS = build_schema("provider_id", "provider_category")

SCORE_COLUMNS = (
    "duplicate_flag",
    "cat_mean",
    "cat_std",
    "amount_zscore",
    "high_amount_flag",
    "provider_volume",
    "provider_volume_zscore",
    "risk_score",
    "high_risk",
)
SCORED_CLAIMS = build_schema(*CLAIMS.names, *SCORE_COLUMNS)

SUBMISSIONS = build_schema(
    "submission_id",
    "received_at",
    *(name for name in UNLABELLED_CLAIMS.names if name != "submission_count"),
)
CSV_LINES = build_schema("line_id", "file_name", "line_text")

_EXTRACT_COLUMNS = (
    "claim_id",
    "provider_id",
    "provider_category",
    "claim_date",
    "claim_amount",
)
SCREENED_CLAIMS = build_schema(
    *_EXTRACT_COLUMNS, "risk_score", "flagged_high_risk", "upcoding_score"
)
PROCESSED_CLAIMS = build_schema(*_EXTRACT_COLUMNS, "submission_count", "is_flagged")

# Other tools write the same data with compatible types, so these are cast rather than rejected.
_CASTABLE_TYPES = {
    IntegerType: IntegralType,
    LongType: IntegralType,
    DoubleType: NumericType,
    DateType: TimestampNTZType | TimestampType,
    TimestampNTZType: TimestampType,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the input"
) -> DataFrame:
    """Validate ``df`` against ``schema`` and return only the schema's columns, cast to their expected types.

    NaN is converted to null once, here, because Spark orders NaN above every number and it would
    otherwise satisfy every "greater than" rule.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        error
        for field in schema
        if (error := _describe_schema_mismatch(field, actual_types.get(field.name)))
    ]
    if errors:
        raise SchemaError(f"Cannot use {source}: {'; '.join(errors)}")
    return df.selectExpr(*map(_build_cast_expr, schema))


def _describe_schema_mismatch(
    field: StructField, actual_type: DataType | None
) -> str | None:
    if actual_type is None:
        return f"column {field.name} is missing"
    if actual_type in (field.dataType, NullType()) or isinstance(
        actual_type, _CASTABLE_TYPES.get(type(field.dataType), ())
    ):
        return None
    return f"column {field.name} is {actual_type.simpleString()}, expected {field.dataType.simpleString()}"


def _build_cast_expr(field: StructField) -> str:
    expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, DoubleType):
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {field.name}"
