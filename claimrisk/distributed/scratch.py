"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimrisk.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STASH_SCOPE_PROPERTY = "claimrisk.stashScope"

_scratch_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if checkpoint_dir is None and not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="claimrisk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as temporary Parquet files and read it back.

    Prefer this to ``materialize`` for claim-level results when later steps read only some columns or rows.
    """
    spark = df.sparkSession
    scope = spark.sparkContext.getLocalProperty(_STASH_SCOPE_PROPERTY)
    path = new_scratch_path(spark, f"{scope}/stash" if scope else "stash")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_stashes(spark: SparkSession) -> Iterator[None]:
    """Scope ``stash`` output to a new directory that is deleted on exit. The output must not be read afterwards.

    The scope includes actions started with ``run_concurrently``, but not other threads sharing the session.
    """
    sc = spark.sparkContext
    scope = f"stashes-{uuid.uuid4().hex}"
    scope_dir = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{get_scratch_root(spark)}/{scope}"
    )
    previous_scope = sc.getLocalProperty(_STASH_SCOPE_PROPERTY)
    sc.setLocalProperty(_STASH_SCOPE_PROPERTY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_STASH_SCOPE_PROPERTY, previous_scope)
        scope_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scope_dir, True
        )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
