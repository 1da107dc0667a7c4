"""Tests that the SimHash byte index finds the same near-duplicate pairs as brute-force fingerprint comparison."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from claimrisk.llm import queries, simhash
from claimrisk.llm.simhash import SimHashSettings
from tests.llm.corpora import (
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def plain_fingerprint(text):
    words = split_words(text)
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(ids, fingerprints, distance=3):
    groups = list(range(len(ids)))
    for left, right in combinations(range(len(ids)), 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= distance and groups[left] != groups[right]:
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    members = (
        [i for i, other in zip(ids, groups) if other == group and i is not None]
        for group in groups
    )
    return list(map(partial(min, default=None), members))


def generate_clustered_fingerprints():
    """Generate fingerprints forming a dense cluster, a long chain, and pairs at Hamming distances 1 to 8."""
    rng = np.random.default_rng(2)

    def flip_bits(value, num_bits, width=64):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(width, num_bits, replace=False)
        )

    centres = rng.integers(2**64, size=82, dtype=np.uint64).tolist()
    chain = [centres.pop()]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 3))
    cluster = [flip_bits(centres[-1], 3, width=30) for _ in range(150)]
    return list(
        {
            *chain,
            *cluster,
            *centres,
            *(flip_bits(centre, 1 + i % 8) for i, centre in enumerate(centres)),
        }
    )


@pytest.mark.parametrize("distance", range(7))
def test_bucketing_and_count_filter_find_all_pairs(distance):
    config = SimHashSettings(max_distance=distance)
    fingerprints = np.array(generate_clustered_fingerprints(), np.uint64)
    pairs = set()
    for mask in config.cell_masks:
        bucket_ids = np.unique(fingerprints & mask, return_inverse=True)[1]
        for left, right in simhash.find_matching_pairs(
            fingerprints, bucket_ids, np.full_like(fingerprints, mask), config
        ):
            pairs |= set(zip(left.tolist(), right.tolist()))
    within_distance = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1
    )
    assert pairs == set(map(tuple, np.argwhere(within_distance).tolist()))


@pytest.mark.parametrize(("tile_rows", "links_at_once"), [(2_048, 10**6), (16, 200)])
def test_handles_skewed_buckets_and_long_chains(
    spark, monkeypatch, tile_rows, links_at_once
):
    fingerprints = generate_clustered_fingerprints()
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprint_col = col("text").cast("long")
    monkeypatch.setattr(
        simhash,
        "with_fingerprint",
        lambda df, _: df.withColumn("fingerprint", fingerprint_col),
    )
    monkeypatch.setattr(simhash, "_LINKS_AT_ONCE", links_at_once)
    groups_df = simhash.find_near_duplicate_groups(
        create_documents_from_texts(spark, map(str, signed_fingerprints)),
        SimHashSettings(tile_rows=tile_rows),
    )
    assert_same_rows(
        groups_df,
        zip(
            range(len(fingerprints)),
            signed_fingerprints,
            reference_components(range(len(fingerprints)), fingerprints),
        ),
    )


def test_groups_edge_case_rows(spark, at_either_size):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(50, 9), None, None, None) for i in range(40)
    ]
    ids = [row[0] for row in rows]
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    result_rows = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "component_id")
    ).collect()
    assert_same_rows(
        ((i, f % 2**64, c) for i, f, c in result_rows),
        zip(ids, fingerprints, reference_components(ids, fingerprints)),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows()
    near_duplicate = (None, f"{rows[8][1].upper()} appended", "yy", "web", 0)
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [near_duplicate, *rows]), "_identity", "_copy"
        )
    )
    assert_same_rows(
        deduplicated_df,
        ((*row, *["mine"] * 4) for row in set(rows) if row[0] not in (1, 2)),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    ids, texts = zip(
        *spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_components(ids, fingerprints),
    )
    assert_same_rows(queries.near_duplicates(spark, small_data), expected)
