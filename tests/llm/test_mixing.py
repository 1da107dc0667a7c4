"""Tests that source mixing follows earliest-deadline-first (EDF) order and stays within one block of its weights."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor
from random import Random

import pytest

from claimrisk.llm import mixing, queries, scheduling
from claimrisk.sources.literals import create_literal_df
from tests.event_log import recorded_stages
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def create_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, "text", "xx", source, 4) for doc_id, source in enumerate(sources)],
    )


def simulate_edf_schedule(shares, num_slots):
    """Return the stream assigned to each slot by a sequential earliest-deadline-first scheduler."""
    weights = {
        stream: Fraction(share, sum(shares))
        for stream, share in enumerate(shares)
        if share
    }
    counts, order = Counter(), []
    for slot in range(num_slots):
        released = (
            stream
            for stream, weight in weights.items()
            if floor(counts[stream] / weight) <= slot
        )
        order.append(
            min(
                released,
                key=lambda stream: (
                    ceil((counts[stream] + 1) / weights[stream]),
                    stream,
                ),
            )
        )
        counts[order[-1]] += 1
    return order


def assert_contiguous_with_bounded_drift(mixed_df, weights, block_size):
    """Assert that positions are contiguous and each source stays within one block of its target count.

    A source lags most just before one of its rows or at the end, and leads most just after one of its rows,
    so only those points need checking.
    """
    rows = sorted(mixed_df.select("position", "source", "weight").collect())
    assert [row.position for row in rows] == list(range(len(rows)))
    counts = Counter()
    total_weight = sum(weights.values())
    for position, source, weight in rows:
        assert weight == weights[source] / total_weight
        assert position * weights[source] < (counts[source] + block_size) * total_weight
        counts[source] += 1
        assert (counts[source] - block_size) * total_weight < (position + 1) * weights[
            source
        ]
    assert all(
        len(rows) * weight < (counts[source] + block_size) * total_weight
        for source, weight in weights.items()
    )


def get_mixed_source_order(spark, shares, num_slots):
    weights = {f"s{stream:03d}": share for stream, share in enumerate(shares)}
    mixed_df = mixing.mix_sources(
        create_corpus(spark, **dict.fromkeys(weights, 1)),
        weights,
        num_slots,
        1,
        max_epochs=num_slots,
    )
    return [
        int(row.source[1:])
        for row in sorted(mixed_df.select("position", "source").collect())
    ]


@pytest.mark.parametrize(
    "shares", [[1], [1, 1, 1], [0, 5, 3, 2], [40, 1, 1, 1, 1, 1, 1, 1, 13]]
)
def test_mix_order_matches_edf_schedule(spark, shares):
    assert get_mixed_source_order(
        spark, shares, 3 * sum(shares)
    ) == simulate_edf_schedule(shares, 3 * sum(shares))


def test_large_weights_are_scheduled_exactly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(scheduling, "TASK_BITS", 6)
    shares = [10**18 // rank**2 + rank for rank in range(1, 41)]
    assert get_mixed_source_order(spark, shares, 900) == simulate_edf_schedule(
        shares, 900
    )


@pytest.mark.parametrize(("count", "slots"), [(300, 384), (511, 450)])
def test_backlogs_and_idle_slots_carry_across_tasks(spark, monkeypatch, count, slots):
    monkeypatch.setattr(scheduling, "TASK_BITS", 3)
    rng = Random(count)
    release_slots = [5, 31, 32, 200, 210, 370, 500]
    blocks = sorted(
        (rng.randrange(80), name, rng.choice(release_slots)) for name in range(count)
    )
    blocks_df = create_literal_df(
        spark, blocks, "deadline long, name long, release long"
    )
    expected = {}
    for slot in range(slots):
        if pending := [
            name
            for _, name, release in blocks
            if release <= slot and name not in expected
        ]:
            expected[pending[0]] = slot
    assert (
        dict(
            scheduling.earliest_deadline_first(blocks_df, slots, "name")
            .select("name", "slot")
            .collect()
        )
        == expected
    )


def test_pass_count_does_not_grow_with_schedule_length(spark, monkeypatch):
    monkeypatch.setattr(scheduling, "TASK_BITS", 8)

    def measure_passes(num_slots):
        blocks_df = spark.range(num_slots).selectExpr(
            "id", "id div 2 AS release", "id + 1 AS deadline"
        )
        with recorded_stages(spark) as stages:
            scheduling.earliest_deadline_first(blocks_df, num_slots, "id")
        return stages.total() / num_slots

    assert measure_passes(4_000) < 1.05 * measure_passes(500)


def test_drift_is_bounded_with_thousands_of_sources(spark):
    sizes = {"big": 2_000} | {f"site{i}": 2 + i % 5 for i in range(3_000)}
    weights = {source: floor(3.5 * size) for source, size in sizes.items()} | {
        "big": 2_000
    }
    corpus_df = create_corpus(spark, **sizes)
    mixed_df = mixing.mix_sources(corpus_df, mixing.temperature_weights(corpus_df))
    assert_contiguous_with_bounded_drift(mixed_df, weights, 4)
    assert mixed_df.select("doc_id").distinct().count() == sum(sizes.values())


def test_tiny_weights_are_exact_and_positions_are_contiguous(spark):
    tail_sizes = {f"site{i}": 1 + i % 3 for i in range(200)}
    weights = {"big": 60_001} | {
        source: {1: 4, 2: 7, 3: 10}[size] for source, size in tail_sizes.items()
    }
    corpus_df = create_corpus(spark, big=60_001, **tail_sizes)
    mixed_df = mixing.mix_sources(corpus_df, mixing.temperature_weights(corpus_df))
    assert_contiguous_with_bounded_drift(mixed_df, weights, 4)
    assert mixed_df.select("doc_id").distinct().count() == corpus_df.count()


def test_single_document_sources_leave_no_trailing_gaps(spark):
    tail_sizes = {f"site{i}": 1 for i in range(300)}
    corpus_df = create_corpus(spark, big=101, small=8, **tail_sizes)
    mixed_df = mixing.mix_sources(corpus_df, mixing.temperature_weights(corpus_df))
    assert_contiguous_with_bounded_drift(
        mixed_df, {"big": 101, "small": 28} | dict.fromkeys(tail_sizes, 4), 4
    )
    assert mixed_df.select("doc_id").distinct().count() == corpus_df.count()


@pytest.mark.parametrize(
    "quotas", [{}, {"a": 3, None: 4}, {"a": 10_007, "b": 7, "c": 1}], ids=str
)
def test_quotas_are_exact_when_length_equals_total_weight(spark, quotas):
    sources = [source for source, quota in quotas.items() for _ in range(quota + 2)]
    corpus_df = documents(
        spark,
        [(doc_id, "text", "xx", source, 4) for doc_id, source in enumerate(sources)],
    )
    mixed_df = mixing.mix_sources(
        corpus_df, quotas, sum(quotas.values()), block_size=1, max_epochs=1
    )
    assert Counter(row.source for row in mixed_df.collect()) == quotas


@pytest.mark.parametrize("block_size", [1, 3])
def test_every_prefix_is_within_one_block_of_target(spark, block_size, at_either_size):
    weights = {"a": 10, "b": 1, "c": 1, "d": 1, "e": 7}
    mixed_df = mixing.mix_sources(
        create_corpus(spark, a=200, b=50, c=9, d=40, e=60), weights, 360, block_size
    )
    counts = Counter()
    for position, row in enumerate(mixing.sort_by_position(mixed_df, 360).collect()):
        counts[row.source] += 1
        assert row.position == position and row.release <= row.slot < row.deadline
        assert all(
            abs(counts[name] - (position + 1) * weight / 20) < block_size
            for name, weight in weights.items()
        )
    assert counts == {name: 18 * weight for name, weight in weights.items()}


def test_small_sources_repeat_up_to_max_epochs(spark):
    mixed_df = mixing.mix_sources(
        create_corpus(spark, big=40, small=15, tiny=2),
        {"big": 1, "small": 1, "tiny": 1},
        max_epochs=3,
    )
    rows = mixed_df.select("source", "epoch", "doc_id").collect()
    assert len(set(rows)) == len(rows)
    epoch_sizes = {"big": [40], "small": [15, 15, 10], "tiny": [2, 2, 2]}
    expected = {
        (source, epoch): size
        for source, sizes in epoch_sizes.items()
        for epoch, size in enumerate(sizes)
    }
    assert Counter(row[:2] for row in rows) == expected


def test_order_depends_on_seed_not_partitioning(spark):
    corpus_df = create_corpus(spark, a=30, b=30)
    weights = {"a": 0.7, "b": 0.3}
    mixed_rows = mixing.mix_sources(corpus_df, weights).collect()
    assert_same_rows(mixing.mix_sources(corpus_df.repartition(3), weights), mixed_rows)
    assert set(mixing.mix_sources(corpus_df, weights, seed=1).collect()) != set(
        mixed_rows
    )


def test_assigns_a_position_to_every_edge_case_row(spark, at_either_size):
    rows = make_edge_case_rows() + [(None, None, None, "web", None)] * 60
    conflicting_df = with_conflicting_columns(
        documents(spark, rows), "slot", "stream", "rank", "document", "draw"
    )
    sizes_df = mixing.count_by_source(conflicting_df)
    assert dict(sizes_df.collect()) == {"web": 69, "books": 3, None: 2}
    mixed_rows = mixing.mix_sources(conflicting_df, sizes_df, block_size=1).collect()
    assert_same_rows((row[:5] for row in mixed_rows), rows)
    assert sorted(row.position for row in mixed_rows) == list(range(len(rows)))
    assert {(row.stream, row.rank, row["odd.name"]) for row in mixed_rows} == {
        ("mine",) * 3
    }


def test_excludes_unweighted_and_missing_sources(spark):
    mixed_df = mixing.mix_sources(
        create_corpus(spark, a=4, b=4, c=4), {"a": 1, "b": 0, "absent": 5}
    )
    assert_same_rows(
        mixed_df.select("source", "weight", "position"),
        [("a", 1.0, position) for position in range(4)],
    )
    assert mixing.mix_sources(
        create_corpus(spark), mixing.count_by_source(create_corpus(spark))
    ).isEmpty()


def test_unlisted_sources_share_the_null_source_weight(spark):
    mixed_df = mixing.mix_sources(
        create_corpus(spark, a=3, b=2, c=1), {"a": 1, None: 1}, block_size=1
    )
    assert [
        row.source == "a" for row in mixing.sort_by_position(mixed_df, 6).collect()
    ] == [False, True] * 3


def test_long_tail_sources_are_weighted_individually(spark):
    tail_sizes = {f"site{i}": 4 for i in range(300)}
    corpus_df = create_corpus(spark, a=36, b=9, **tail_sizes)
    assert (
        dict(mixing.count_by_source(corpus_df).collect())
        == {"a": 36, "b": 9} | tail_sizes
    )
    assert dict(mixing.temperature_weights(corpus_df).collect()) == {
        "a": 36,
        "b": 18,
    } | dict.fromkeys(tail_sizes, 12)
    assert (
        dict(mixing.capped_weights(mixing.count_by_source(corpus_df)).collect())
        == {"a": 8, "b": 8} | tail_sizes
    )


def test_computes_weights_from_source_sizes(spark):
    assert dict(
        mixing.temperature_weights(create_corpus(spark, a=400, b=100, c=4)).collect()
    ) == {"a": 400, "b": 200, "c": 14}
    sizes_df = mixing.count_by_source(create_corpus(spark, a=90, b=6, c=3))
    assert dict(mixing.capped_weights(sizes_df).collect()) == {"a": 66, "b": 6, "c": 3}


def test_query_includes_every_document_without_python_udfs(spark, small_data):
    mixed_df = queries.mix_sources(spark, small_data)
    assert mixed_df.select("doc_id").distinct().count() == 200
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
