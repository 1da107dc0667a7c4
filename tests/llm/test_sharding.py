"""Tests that shards have exact sizes and that rows are shuffled uniformly at random."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimrisk.llm import queries
from claimrisk.llm.sharding import (
    PARTITION_ROWS,
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_largest_partition_fraction, settings


def assert_exact_shards(rows, num_shards):
    expected = [(i % num_shards, i // num_shards) for i in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_communication_matrix_has_exact_marginals_beyond_a_billion_rows():
    sent = np.array([7 * 10**10, 0, 5, 3 * 10**10 - 5])
    received = np.full(4, 25 * 10**9)
    matrix = np.array(
        [CommunicationMatrix(sent, received, 1).row(sender) for sender in range(4)]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sent).all()
        and (matrix.sum(axis=0) == received).all()
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    frequencies = Counter(
        sample_multivariate_hypergeometric(np.array([4, 6]), 5, rng)[0]
        for _ in range(10_000)
    )
    for count in range(5):
        assert frequencies[count] / 10_000 == pytest.approx(
            comb(4, count) * comb(6, 5 - count) / comb(10, 5), abs=0.015
        )


def test_all_assignments_are_equally_likely():
    matrices = (
        CommunicationMatrix(np.array([1, 2, 1]), np.array([2, 1, 1]), seed)
        for seed in range(2_400)
    )
    frequencies = Counter(
        tuple(np.concatenate([matrix.receivers(sender) for sender in range(3)]))
        for matrix in matrices
    )
    assert len(frequencies) == 12 and all(
        150 < count < 250 for count in frequencies.values()
    )


def test_output_is_uncorrelated_with_input_order_and_shards_span_partitions(spark):
    sharded_df = shuffle_into_shards(spark.range(0, 10_001, numPartitions=3), 2)
    rows = sharded_df.collect()
    assert_exact_shards(rows, 2)
    assert np.abs(np.corrcoef(np.array(rows).T)[0, 1:]).max() < 0.04
    assert get_largest_partition_fraction(sharded_df.where("slot >= 0")) < 0.2


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_preserves_edge_case_row_values(spark, shards):
    rows = shuffle_into_shards(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "slot", "_segment"
        ),
        shards,
    ).collect()
    assert_exact_shards(rows, shards)
    assert_same_rows(
        (row[:6] for row in rows), ((*row, "mine") for row in make_edge_case_rows())
    )


def test_result_is_stable_when_file_splits_change(spark, tmp_path):
    table = pa.table({"number": np.arange(PARTITION_ROWS + 999)})
    pq.write_table(table, tmp_path / "rows.parquet", row_group_size=99_999)
    sharded_df = shuffle_into_shards(spark.read.parquet(str(tmp_path)), 3)
    summary_exprs = ("count(DISTINCT shard, slot)", "max(slot)", "bit_xor(xxhash64(*))")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700k"}):
        small_split_summary = sharded_df.selectExpr(*summary_exprs).first()
    assert small_split_summary == sharded_df.selectExpr(*summary_exprs).first()
    assert small_split_summary[:2] == (
        PARTITION_ROWS + 999,
        (PARTITION_ROWS + 998) // 3,
    )


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []


def test_written_files_contain_contiguous_slot_ranges(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(300), 3), str(tmp_path / "shards"))
    slot_ranges = sorted(
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "shards/shard=1").glob("*.parquet")
    )
    assert sum(slot_ranges, []) == list(range(100))


def test_query_is_deterministic_and_reports_sizes_and_checksums(
    spark, medium_data, sample_documents
):
    result, rerun_result = (
        collect_by_doc_id(queries.shard_documents(spark, medium_data)) for _ in range(2)
    )
    encoded = sample_documents.text.sort_index().str.encode("utf-8")
    assert result.equals(rerun_result) and set(result.shard.value_counts()) == {25}
    assert (result["size"] == encoded.map(len) + 16).all() and (
        result.text_crc32 == encoded.map(zlib.crc32)
    ).all()
