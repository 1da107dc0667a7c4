"""Ingest untrusted CSV files line by line, so that a malformed line rejects one claim rather than the whole file.

The input has one row per line: ``line_id`` (increasing within a file), ``file_name`` and ``line_text``.
Column order may differ between files, so each line is parsed against its own file's header.
Lines are never grouped by file, so a large file can be processed by many tasks in parallel.

Spark's built-in CSV reader is not used here because it silently tolerates malformed quoting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from claimrisk.distributed.lookup import Lookup
from claimrisk.functions.nulls import present
from claimrisk.schemas import CLAIMS, CSV_LINES, LABEL
from claimrisk.sources.csv_files import NULL_VALUES
from claimrisk.sources.tables import with_row_number_by_split

# Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_COUNT_PATTERN = r"\A[0-9]{1,18}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Ordered from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ("empty", "integer", "double", "string")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the one-row-per-line DataFrame that this module's functions expect."""
    text_df = spark.read.text(path).withColumn("file_name", col("_metadata.file_path"))
    return (
        with_row_number_by_split(text_df, "line_id")
        .withColumnRenamed("value", "line_text")
        .select(*CSV_LINES.names)
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each data line with its claim columns as strings and a rejection ``reason``, which is null if valid."""
    header = col("header")
    required_columns = lit(CLAIMS.names)
    is_valid_header = forall(
        required_columns,
        lambda name: array_size(F.filter(header, lambda field: field == name)) == 1,
    )
    positions = transform(
        required_columns, lambda name: array_position(header, name).cast("int") - 1
    )
    layouts_df = (
        _parse_headers(lines_df)
        .withColumn("positions", when(is_valid_header, positions))
        .drop("header")
    )
    claim_columns = {
        name: expr(f"get(fields, positions[{index}])")
        for index, name in enumerate(CLAIMS.names)
    }
    records_df = _parse_data_lines(
        lines_df, Lookup.of(layouts_df, "file_name")
    ).withColumns(claim_columns)
    return records_df.select(
        *CSV_LINES.names, *CLAIMS.names, _get_rejection_reason().alias("reason")
    )


def get_accepted_claims(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``line_id``, ``extra_columns`` and the typed claim columns of valid lines, without deduplicating."""
    cast_exprs = (
        f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in CLAIMS
    )
    return validated_df.where(col("reason").isNull()).selectExpr(
        "line_id", *extra_columns, *cast_exprs
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with the first validation rule it failed."""
    return validated_df.where(present("reason")).select(
        "line_id", "file_name", "reason", "line_text"
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """For each file and column, infer the narrowest type that fits every value on well-formed lines."""
    header_lookup = Lookup.of(
        _parse_headers(lines_df).where(present("header")), "file_name"
    )
    value = col("value")
    type_index = (
        when(value.isNull(), 0)
        .when(value.rlike(_INTEGER_PATTERN), 1)
        .when(value.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    stats_df = (
        _parse_data_lines(lines_df, header_lookup)
        .where(_matches_header_width())
        .select("file_name", posexplode("fields").alias("index", "value"))
        .withColumn("type", type_index)
        .groupBy("file_name", "index")
        .agg(
            F.max("type").alias("widest"),
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
        )
    )
    columns_df = header_lookup.rows.select(
        "file_name", posexplode("header").alias("index", "column_name")
    )
    return (
        columns_df.join(stats_df, ["file_name", "index"], "left")
        .fillna(0)
        .select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            "column_name",
            get(lit(list(_INFERRED_TYPES)), "widest").alias("inferred_type"),
            "value_count",
            "null_count",
        )
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into a ``header`` array, which is null if the line is empty or malformed."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("text"),
    )
    header = when(col("text") != "", _split_fields(col("text")))
    return first_lines_df.select(
        "file_name",
        "header_id",
        header.alias("header"),
        array_size(header).alias("width"),
    )


def _parse_data_lines(lines_df: DataFrame, header_lookup: Lookup) -> DataFrame:
    """Parse each non-empty line after the header into a ``fields`` array, replacing ``NULL_VALUES`` with null."""
    data_lines_df = header_lookup.attach(
        lines_df.where(col("line_text") != ""), "inner"
    ).where("line_id > header_id")
    fields = transform(
        _split_fields(col("line_text")),
        lambda field: when(~field.isin(*NULL_VALUES), field),
    )
    # The explode blocks predicate pushdown; otherwise a later filter would re-split the line for each field reference.
    return data_lines_df.withColumn("fields", explode(array(fields)))


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _matches_header_width() -> Column:
    return array_size("fields").eqNullSafe(col("width"))


def _get_rejection_reason() -> Column:
    """Return the first validation rule a line fails. Format checks evaluate to null on null values, which pass."""
    date = col("claim_date")
    is_valid_date = date.rlike(_DATE_PATTERN) & date.try_cast("date").isNotNull()
    return (
        when(col("positions").isNull(), "bad_header")
        .when(~_matches_header_width(), "bad_shape")
        .when(col("claim_id").isNull(), "missing_id")
        .when(~col("claim_amount").rlike(_DECIMAL_PATTERN), "bad_amount")
        .when(date.isNotNull() & ~is_valid_date, "bad_date")
        .when(~col("submission_count").rlike(_COUNT_PATTERN), "bad_count")
        .when(col(LABEL).isNull() | ~col(LABEL).isin("0", "1"), "bad_label")
    )
