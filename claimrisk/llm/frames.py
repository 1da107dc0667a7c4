"""Spark helpers shared by the operators: running Arrow batch functions and assigning stable row ids."""

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

import claimrisk
from claimrisk.distributed.scratch import new_scratch_path, stash
from claimrisk.llm.texts import iter_text_slices
from claimrisk.sources.files import Location

Columns = Mapping[str, object]
Built = TypeVar("Built")

_shipped_to = WeakSet()
_shipping = threading.Lock()


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ensure_parquet_backed(df: DataFrame) -> DataFrame:
    """Return ``df`` if it reads directly from Parquet, or else a copy written to the shared scratch directory."""
    return df if _is_plain_parquet(df) else stash(df)


def with_row_origin(df: DataFrame, name: str) -> DataFrame:
    """Add a struct of ``file`` and ``row`` that identifies each row and is stable across reads and task retries.

    ``file`` is a hash of the file path, and ``row`` is the zero-based row index within that file.
    """
    parquet_df = ensure_parquet_backed(df)
    metadata = parquet_df.metadataColumn("_metadata")
    origin = struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )
    return parquet_df.withColumn(name, origin)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of ``schema``, keyed by name."""
    distribute_package(df.sparkSession)
    arrow_schema = arrow_layout(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    *settings: object,
) -> DataFrame:
    """Apply ``func(group, *settings)`` to each group, passed as an Arrow table. Group sizes must be bounded."""
    distribute_package(df.sparkSession)
    arrow_schema = arrow_layout(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(func(group, *settings), arrow_schema)]
        )

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_text_batches(
    documents: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, computed by ``func`` from batches of whole texts.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    distribute_package(documents.sparkSession)
    arrow_schema = arrow_layout(schema)

    @arrow_udf(DataType.fromDDL(schema))
    def text_results(texts: pa.Array) -> pa.Array:
        with _worker_memory_cleanup():
            chunks = [
                to_record_batch(func(texts[rows]), arrow_schema).to_struct_array()
                for rows in iter_text_slices(texts)
            ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not copy it into a later filter and run it twice.
    result_col = unique_column_name(documents, "_result")
    result_df = documents.withColumn(
        result_col, text_results.asNondeterministic()(sanitize_text())
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


@lru_cache(maxsize=1)
def kept_in_worker(build: Callable[[Hashable], Built], recipe: Hashable) -> Built:
    """Return ``build(recipe)``, cached across tasks. Each Python worker caches only the most recent result."""
    return build(recipe)


def arrow_layout(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays keyed by column name."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in arrow_schema.names}, arrow_schema
    )


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application, via the shared scratch directory."""
    with _shipping:
        if spark.sparkContext in _shipped_to:
            return
        package_dir = Path(claimrisk.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        Location(spark, path).create(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


@contextmanager
def _worker_memory_cleanup() -> Iterator[None]:
    """Clear the worker cache if the batch did not use it and release unused memory, since workers outlive jobs."""
    cache_info_before = kept_in_worker.cache_info()
    yield
    if kept_in_worker.cache_info() == cache_info_before:
        kept_in_worker.cache_clear()
    pa.default_memory_pool().release_unused()


def _is_plain_parquet(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() == "Project" and node.deterministic():
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation"
        and node.relation().toString().lower() == "parquet"
    )
