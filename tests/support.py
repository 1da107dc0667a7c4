"""Helpers for building small test tables and comparing results."""

import csv
import datetime
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimrisk.distributed import skew
from claimrisk.schemas import CLAIMS, LABEL

START_DATE = datetime.date(2024, 1, 1)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_DEFAULT_VALUES = {
    "provider_id": "p1",
    "provider_category": "A",
    "drug_code": "d1",
    "claim_amount": 10.0,
    "claim_date": START_DATE,
    "submission_count": 1,
    "region": "north",
    LABEL: 0,
}


def day(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(offset)


def create_arrow_table(
    rows: Iterable[Mapping], schema: StructType = CLAIMS
) -> pa.Table:
    """Build an Arrow table from partial rows, filling in default values and unique claim and patient IDs."""
    records = [
        _DEFAULT_VALUES
        | {"claim_id": f"c{row_number:05d}", "patient_id": f"patient{row_number}"}
        | dict(row)
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = CLAIMS
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(
    path: Path, rows: Iterable[Mapping], schema: StructType = CLAIMS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def amounts(*values: float | None, **common_fields: object) -> list[dict]:
    return [{"claim_amount": value, **common_fields} for value in values]


def column(df: DataFrame, name: str, order_by: str = "claim_id") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_by_claim_id(df: DataFrame) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, indexed and sorted by claim ID."""
    return df.toArrow().to_pandas().set_index("claim_id").sort_index()


def get_largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def read_published_csv(output_dir: str | Path, name: str) -> list[dict[str, str]]:
    """Read a published CSV table in file order, using only its fixed path as an external consumer would."""
    rows = []
    for path in sorted(Path(output_dir, f"{name}.csv").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles to about nine significant digits."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types, strict=True)
        ]
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: disable broadcast joins and partition coalescing, and detect hot keys in small data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        yield


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not change the row order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
