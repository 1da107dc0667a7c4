"""Deterministic train/test and k-fold splits of labelled claims, stratified by the fraud label.

A split depends only on the claim ids, their labels and the seed. It is computed from those two
columns, and the returned callable applies it to any DataFrame that contains the same claims.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, struct, when

from claimrisk.distributed.sampling import RandomOrder, random_sort_key
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.schemas import LABEL

TEST_SIZE = 0.2
NUM_FOLDS = 5
IS_TRAINING = "split = 'train'"
IS_TEST = "split = 'test'"

SplitAssigner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Holdout:
    """A train/test split. Test claims have a random sort key at or below their label's cutoff, if it has one."""

    seed: int
    last_draws: tuple[tuple[int, str] | None, ...]

    def __call__(self, claims: DataFrame) -> DataFrame:
        """Add ``split``, which is 'train' or 'test'."""
        sort_key = random_sort_key("claim_id", "holdout", self.seed)
        is_test = lit(False)
        for label, cutoff in enumerate(self.last_draws):
            if cutoff:
                cutoff_key = struct(
                    lit(cutoff[0]).cast("long").alias("hash"),
                    lit(cutoff[1]).alias("claim_id"),
                )
                is_test |= (col(LABEL) == label) & (sort_key <= cutoff_key)
        return claims.withColumn("split", when(is_test, "test").otherwise("train"))


def draw_holdout(
    claims: DataFrame, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> Holdout:
    """Sample a stratified test set.

    The test set is ``test_size`` of the claims, rounded up. Its fraud count is proportional to
    the overall fraud rate, rounded to the nearest integer.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    random_order = RandomOrder(claims, "claim_id", LABEL, "holdout", seed)
    n_legit, n_fraud = random_order.sizes(0, 1)
    n_test = math.ceil((n_legit + n_fraud) * Fraction(str(test_size)))
    n_test_fraud = math.floor(
        Fraction(n_test * n_fraud, n_legit + n_fraud or 1) + Fraction(1, 2)
    )
    split = random_order.divide(
        lambda label, _: [
            when(label == 1, n_test_fraud)
            .when(label == 0, n_test - n_test_fraud)
            .otherwise(0)
        ]
    )
    return Holdout(seed, split.first_cuts(0, 1))


def draw_folds(
    claims: DataFrame, folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> SplitAssigner:
    """Return a function that adds a 1-based ``fold``. Within each label, fold sizes differ by at most 1."""
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}")
    split = RandomOrder(claims, "claim_id", LABEL, "folds", seed).divide(
        lambda _, size: [floor(size * fold / folds) for fold in range(1, folds)]
    )
    return lambda df: split.attach(df).select(*df.columns, expr("part + 1 AS fold"))


def stratified_split(
    claims: DataFrame, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified train/test ``split`` column to the claims."""
    return draw_holdout(claims, test_size, seed)(claims)
