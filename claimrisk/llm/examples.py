"""Deterministic, size-bounded sampling of labelled documents for training the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from claimrisk.distributed.scratch import materialize

# Rows are pre-filtered by hash to about this multiple of the sample size before sorting.
OVERSAMPLING = 4

_HASH_RANGE = 2**52


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in [0, 1)."""
    return pmod(xxhash64(lit("example"), *columns), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, or all rows if there are at most ``size``."""
    candidates_df = df.where(uniform_hash(*key_cols) * df.count() < OVERSAMPLING * size)
    return candidates_df.orderBy(uniform_hash(*key_cols)).limit(size)


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and a binary ``label`` for the documents of up to ``max_examples`` labelled ids.

    Null ids and labels are dropped, and an id with conflicting labels is treated as positive.
    """
    valid_df = labels.where(col("doc_id").isNotNull() & col(label_col).isNotNull())
    doc_labels_df = valid_df.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    sample_df = broadcast(
        materialize(bounded_sample(materialize(doc_labels_df), max_examples, "doc_id"))
    )
    return (
        documents.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select("text", "label")
    )
