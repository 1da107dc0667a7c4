"""Tests that skew-resistant primitives match their plain equivalents and distribute work across partitions."""

from collections import Counter
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from claimrisk.distributed import windows
from claimrisk.distributed.components import connected_components
from claimrisk.distributed.concurrency import run_concurrently
from claimrisk.distributed.logistic import TrainingSplit, LogisticProblem, fit_logistic
from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.sampling import RandomOrder
from claimrisk.distributed.scratch import (
    CHECKPOINT_SETTING,
    freeing_stashes,
    get_scratch_root,
    stash,
)
from claimrisk.distributed.skew import HotKeys, salted_join
from claimrisk.functions.draws import seeded_hash
from claimrisk.sources.files import Location
from claimrisk.sources.literals import create_literal_df
from tests.support import (
    assert_same_rows,
    get_largest_partition_fraction,
    get_physical_plan,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key, a quarter have a null key, and some values are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN NULL ELSE string(id % 97) END"
    return spark.range(0, 4000, numPartitions=3).selectExpr(
        "id", f"{key_expr} AS key", "nullif(id % 7, 3) AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(skewed, at_either_size, keys):
    sliced_df = windows.over_slices(
        skewed,
        keys,
        [desc("id")],
        so_far=windows.running_sum("value"),
        overall=windows.group_sum("value"),
        before=windows.lag_struct("id", "value"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(desc("id"))
    expected_cols = (
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        lag(struct("id", "value")).over(ordered_window),
    )
    assert_same_rows(sliced_df, skewed.select("*", *expected_cols))


def test_window_over_hot_key_is_split_across_partitions(skewed, as_if_large):
    running_sum_df = windows.with_group_measures(
        skewed,
        HotKeys.find(skewed, ["key"]),
        ["id"],
        so_far=windows.running_sum("value"),
    )
    assert_same_rows(
        running_sum_df,
        skewed.withColumn(
            "so_far", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
        ),
    )
    assert get_largest_partition_fraction(running_sum_df) < 0.15


def test_global_row_numbers_are_consecutive_from_one(skewed, at_either_size):
    numbered_df = windows.with_global_row_number(skewed, [desc("id")], "position")
    assert_same_rows(numbered_df, skewed.withColumn("position", 4000 - col("id")))


def test_skew_detection_finds_only_hot_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id % 1000 + 1) AS key")
    assert list(HotKeys.find(df, ["key"]).shares.values()) == [3]
    assert not HotKeys.find(df.where("key > 0"), ["key"]).shares


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_splits_hot_key(skewed, as_if_large, how):
    dimension_df = skewed.where("key != '3'").groupBy("key").count()
    joined_df = salted_join(skewed, dimension_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(dimension_df, "key", how))
    assert get_largest_partition_fraction(joined_df) < 0.45


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark, skewed):
    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(10).select(
            col("id").cast("string").alias("key"), lit("x" * text_length).alias("text")
        )
        return "BroadcastHashJoin" in get_physical_plan(
            Lookup.of(lookup_df, "key").attach(skewed)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert is_broadcast(10)
        assert not is_broadcast(10_000)


def test_random_split_assigns_exact_counts_by_hash_rank_per_stratum(
    skewed, at_either_size
):
    random_order = RandomOrder(skewed.repartition(5), "id", "key", "test", seed=1)
    split_df = random_order.divide(
        lambda _, size: [floor(size / 20), floor(size / 2)]
    ).attach(skewed)
    stratum_window = Window.partitionBy("key")
    size = count("*").over(stratum_window)
    rank = row_number().over(stratum_window.orderBy(seeded_hash("id", "test", 1)))
    expected_split = (
        when(rank <= floor(size / 20), 0).when(rank <= floor(size / 2), 1).otherwise(2)
    )
    assert_same_rows(split_df, skewed.select("*", size, expected_split))
    assert random_order.sizes("hot", None, "absent") == (2000, 1000, 0)


def test_connected_components_on_chain_star_and_random_edges(spark, at_either_size):
    rng = Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, spoke) for spoke in range(100, 500)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
    ]
    component_by_node = {
        node: {node} for edge in edges if edge[0] != edge[1] for node in edge
    }
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "a long, b long"), "a", "b"
    )
    assert_same_rows(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )
    assert (
        max(Counter(row.component for row in components_df.collect()).values()) == 400
    )


def test_newton_solver_converges_on_separable_and_badly_scaled_problems(spark):
    separable = [(-2, 0, 0), (-1, 0, 0), (1, 0, 1)]
    badly_scaled = (
        [(0, 1, 0)] * 5000
        + [(0.1, 0, 1), (300, -80, 0)]
        + [(1, 2, 1)] * 9000
        + [(-40, 9, 1)] * 2
    )
    rows = [
        (part, *row)
        for part, dataset in enumerate((separable, badly_scaled))
        for row in dataset
    ]
    train_df = create_literal_df(spark, rows, "part int, a double, b double, label int")
    problems = [
        LogisticProblem(TrainingSplit(before=1), (1e6, 1e6), (0, 0), (1, 1)),
        LogisticProblem(TrainingSplit(without=0), (1, 1), (0, 0), (1, 1)),
    ]
    solutions = fit_logistic(train_df, ["a", "b"], problems, penalty=1.0)
    for dataset, problem, coefficients in zip(
        (separable, badly_scaled), problems, solutions, strict=True
    ):
        a, b, label = np.array(dataset).T
        design_matrix = np.column_stack([a, b, np.ones_like(a)])
        residuals = problem.class_weights[0] * (
            (1 + np.tanh(design_matrix @ coefficients / 2)) / 2 - label
        )
        assert design_matrix.T @ residuals + coefficients * [1, 1, 0] == pytest.approx(
            0, abs=1e-6
        )


def test_concurrent_actions_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_root_uses_checkpoint_dir_and_requires_one_on_cluster(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in get_scratch_root(spark)
    fake_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(fake_cluster_session)


def test_cleanup_scope_deletes_only_its_own_scratch_files_even_on_error(spark):
    def write_scratch_file():
        return Location(spark, stash(spark.range(0, 1, 1, 1)).inputFiles()[0])

    preexisting_file = write_scratch_file()
    with pytest.raises(InterruptedError), freeing_stashes(spark):
        (thread_file,) = run_concurrently(spark, write_scratch_file)
        with freeing_stashes(spark):
            inner_scope_file = write_scratch_file()
        assert thread_file.exists() and not inner_scope_file.exists()
        outer_scope_file = write_scratch_file()
        raise InterruptedError
    assert (
        preexisting_file.exists()
        and not thread_file.exists()
        and not outer_scope_file.exists()
    )
