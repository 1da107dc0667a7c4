"""Tests for column expressions and schema validation."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimrisk.functions.hundredths import exact_sum, rounded_mean
from claimrisk.functions.numbers import (
    as_flag,
    clip,
    number,
    round_to,
    rounded_ratio,
    safe_ratio,
    sample_stddev,
)
from claimrisk.schemas import SchemaError, conform_to_schema, build_schema
from tests.invented_claims import sample_normal, sample_uniform
from tests.support import amounts, column, table


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_clip_preserves_nulls(spark):
    assert evaluate(
        spark, *(clip(number(value), 0, 5) for value in (-1, 2, 9, None))
    ) == [0, 2, 5, None]


def test_null_condition_and_zero_denominator_return_zero(spark):
    assert evaluate(spark, as_flag(number(None) > 1), safe_ratio(lit(1), lit(0))) == [
        0,
        0,
    ]


def test_round_to_matches_numpy(spark):
    rounded_df = spark.range(3000).select(
        "id", round_to(col("id") / 1000, 2).alias("value")
    )
    assert (
        column(rounded_df, "value", "id")
        == np.round(np.arange(3000) / 1000, 2).tolist()
    )


def test_rounded_ratio_rounds_exact_fraction_half_to_even(spark):
    pairs_df = (
        spark.range(320 * 320)
        .selectExpr("id % 320 AS a", "id div 320 + 1 AS b")
        .where("a <= b")
    )
    for a, b, rounded in pairs_df.withColumn(
        "rounded", rounded_ratio(col("a"), col("b"), 4)
    ).collect():
        assert rounded == float(round(Fraction(a, b), 4))


@pytest.mark.parametrize(
    ("values", "expected"),
    [((3.56, 3.57), 3.56), ((3.57, 3.58), 3.58), ((None,), None)],
)
def test_rounded_mean_rounds_half_to_even(spark, values, expected):
    assert (
        table(spark, amounts(*values)).agg(rounded_mean(col("claim_amount"))).first()[0]
        == expected
    )


def test_sum_and_stddev_have_no_floating_point_error_across_partitions(spark):
    amounts_df = spark.range(0, 100_001, numPartitions=7).select(
        lit(0.1).alias("amount")
    )
    assert tuple(
        amounts_df.agg(exact_sum(col("amount")), sample_stddev(col("amount"))).first()
    ) == (10_000.1, 0)


def test_samples_match_distribution_and_are_independent_across_salts(spark):
    samples_df = spark.range(100_000).select(
        sample_uniform("id", "one"),
        sample_uniform("id", "other"),
        sample_normal("id", "one"),
    )
    uniform, other_uniform, normal = np.array(samples_df.collect()).T
    assert 0 < uniform.min() and uniform.max() < 1
    assert np.quantile(uniform, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )
    assert np.corrcoef(uniform, other_uniform)[0, 1] == pytest.approx(0, abs=0.02)
    assert (normal.mean(), normal.std()) == pytest.approx((0, 1), abs=0.02)


def test_conform_to_schema_casts_compatible_types_and_converts_nan_to_null(spark):
    df = spark.range(1).select(
        lit(math.nan).alias("claim_amount"), lit(2).alias("submission_count"), "id"
    )
    conformed_df = conform_to_schema(
        df, build_schema("submission_count", "claim_amount")
    )
    assert conformed_df.dtypes == [
        ("submission_count", "bigint"),
        ("claim_amount", "double"),
    ]
    assert tuple(conformed_df.first()) == (2, None)


def test_conform_to_schema_reports_all_mismatches(spark):
    df = spark.range(1).select(lit("12.50").alias("claim_amount"))
    with pytest.raises(
        SchemaError,
        match="claim_id is missing.*claim_amount is string, expected double",
    ):
        conform_to_schema(df, build_schema("claim_id", "claim_amount"))
