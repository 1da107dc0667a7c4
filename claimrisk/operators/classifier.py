"""The fraud classifier: a class-balanced logistic regression on the four indicators.

Training reads a narrow, materialised copy of the features, so optimiser iterations do not recompute
the upstream joins. The fitted model is a small set of parameters, applied as a column expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, exp, get, lit

from claimrisk.distributed.logistic import TrainingSplit, LogisticProblem, fit_logistic
from claimrisk.distributed.lookup import Lookup
from claimrisk.distributed.scratch import stash
from claimrisk.functions.nulls import present
from claimrisk.functions.numbers import as_flag
from claimrisk.operators.indicators import INDICATORS
from claimrisk.operators.metrics import with_unit_claim_count
from claimrisk.schemas import LABEL
from claimrisk.sources.literals import create_literal_df

FRAUD_THRESHOLD = 0.5
L2_PENALTY = 1.0
TERMS_SCHEMA = (
    "term string, feature_mean double, feature_scale double, coefficient double"
)

_SCALED_NAMES = (
    "duplicate_scaled",
    "high_amount_scaled",
    "amount_scaled",
    "volume_scaled",
)


class SingleClassError(ValueError):
    """Raised when the training data does not contain both fraudulent and legitimate claims."""


@dataclass(frozen=True)
class Feature:
    """A model input, with the mean and scale computed from the training data."""

    name: str
    mean: float
    scale: float

    def standardized(self) -> Column:
        """Return the feature with nulls filled, centred and scaled."""
        return (_fill_missing(self.name) - self.mean) / self.scale


@dataclass(frozen=True)
class PartProfiles:
    """Class sizes and feature moments for each fold (e.g. a cross-validation fold or a quarter), in order.

    ``moments[fold, feature]`` holds the minimum, maximum, sum and sum of squares, so the scaling for
    any union of folds can be derived without another pass over the data.
    """

    numbers: np.ndarray
    class_sizes: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(
        cls, claims: DataFrame, fold: Column, features: Sequence[str] = INDICATORS
    ) -> "PartProfiles":
        """Compute the statistics in a single pass, collecting one small row per fold."""
        moments = (
            array(F.min(x), F.max(x), F.sum(x), F.sum(x * x))
            for x in map(_fill_missing, features)
        )
        sizes = array(*(count_if(col(LABEL) == label) for label in (0, 1)))
        rows = sorted(
            claims.groupBy(fold.alias("part")).agg(sizes, array(*moments)).collect()
        )
        fold_ids, class_sizes, stats = (
            [row[index] for row in rows] for index in range(3)
        )
        return cls(
            np.array(fold_ids),
            np.reshape(class_sizes, (-1, 2)),
            np.reshape(stats, (-1, len(features), 4)),
        )

    def problem(self, split: TrainingSplit) -> LogisticProblem:
        """Build the training problem for ``split``, with balanced class weights.

        Features are standardised by mean and population standard deviation. Constant features are
        only centred.
        """
        in_split = (self.numbers < split.before) & (self.numbers != split.without)
        sizes, (mins, maxes, sums, squares) = (
            self.class_sizes[in_split].sum(axis=0),
            self.moments[in_split].T,
        )
        count = max(sizes.sum(), 1)
        minimum = mins.min(axis=1, initial=np.inf)
        is_constant = minimum == maxes.max(axis=1, initial=-np.inf)
        means = np.where(is_constant, minimum, sums.sum(axis=1) / count)
        stddevs = np.sqrt(np.maximum(squares.sum(axis=1) / count - means**2, 0))
        scales = np.where(is_constant | (stddevs == 0), 1, stddevs)
        weights = tuple(float(size and count / 2 / size) for size in sizes)
        return LogisticProblem(
            split, weights, tuple(means.tolist()), tuple(scales.tolist())
        )


@dataclass(frozen=True)
class FraudModel:
    """A fitted model: ordered features with their scaling, and coefficients on the standardised scale."""

    features: tuple[Feature, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def probability(self) -> Column:
        """Return the fraud probability as a column expression that is never null."""
        terms = (
            feature.standardized() * coefficient
            for feature, coefficient in self.weighted_features()
        )
        return _sigmoid(sum(terms, self.intercept))

    def predict(self, indicators: DataFrame) -> DataFrame:
        """Add ``fraud_probability``, and ``prediction``: 1 where it is strictly above ``FRAUD_THRESHOLD``."""
        scored = indicators.withColumn("fraud_probability", self.probability())
        return scored.withColumn(
            "prediction", as_flag(col("fraud_probability") > FRAUD_THRESHOLD)
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame, with one row per feature and one for the intercept."""
        rows = [
            (f.name, f.mean, f.scale, coefficient)
            for f, coefficient in self.weighted_features()
        ]
        return create_literal_df(
            spark, [*rows, ("intercept", None, None, self.intercept)], TERMS_SCHEMA
        )

    def weighted_features(self) -> list[tuple[Feature, float]]:
        """Return ``(feature, coefficient)`` pairs."""
        return list(zip(self.features, self.coefficients, strict=True))


def materialize_features(
    indicators: DataFrame, *extra_cols: str, features: Sequence[str] = INDICATORS
) -> DataFrame:
    """Materialise the features, label and ``extra_cols`` of labelled claims without a shuffle.

    Each row gets a ``claim_count`` of 1.
    """
    return with_unit_claim_count(
        stash(indicators.where(present(LABEL)).select(*features, LABEL, *extra_cols))
    )


def build_model_input(indicators: DataFrame) -> DataFrame:
    """Return each claim's standardised features, label and class weight, using all claims as training data."""
    problem = PartProfiles.of(indicators, lit(0)).problem(TrainingSplit())
    features = zip(
        _build_scaled_features(problem, INDICATORS), _SCALED_NAMES, strict=True
    )
    weight = get(lit(list(problem.class_weights)), LABEL).alias("class_weight")
    scaled = (feature.standardized().alias(name) for feature, name in features)
    return indicators.select("claim_id", *scaled, LABEL, weight)


def fit_classifier(
    claims: DataFrame, features: Sequence[str] = INDICATORS, penalty: float = L2_PENALTY
) -> FraudModel:
    """Minimise the class-weighted log loss of all claims plus ``penalty / 2`` times the squared coefficients."""
    problem = PartProfiles.of(claims, lit(0), features).problem(TrainingSplit())
    return fit_classifiers(claims, lit(0), [problem], features, penalty)[0]


def fit_classifiers(
    claims: DataFrame,
    fold: Column,
    problems: Sequence[LogisticProblem],
    features: Sequence[str] = INDICATORS,
    penalty: float = L2_PENALTY,
) -> list[FraudModel]:
    """Fit one model per problem, on the claims whose ``fold`` is in that problem's training split."""
    if not all(min(problem.class_weights) for problem in problems):
        raise SingleClassError(
            "Cannot train the classifier: the training claims must include both labels, 0 and 1"
        )
    feature_cols = (_fill_missing(name).alias(name) for name in features)
    examples = claims.select(
        *feature_cols, col(LABEL).alias("label"), fold.alias("part")
    )
    fitted = fit_logistic(examples, features, problems, penalty).tolist()
    return [
        FraudModel(
            _build_scaled_features(problem, features), tuple(coefficients), intercept
        )
        for problem, (*coefficients, intercept) in zip(problems, fitted, strict=True)
    ]


def predict_by_fold(
    claims: DataFrame, fold_col: str, models: Mapping[int, FraudModel]
) -> DataFrame:
    """Add ``probability`` from the model for each claim's fold, dropping claims whose fold has no model.

    The models must have been fitted on ``INDICATORS``.
    """
    rows = [
        (
            fold_id,
            model.intercept,
            [[f.mean, f.scale, weight] for f, weight in model.weighted_features()],
        )
        for fold_id, model in models.items()
    ]
    table = create_literal_df(
        claims.sparkSession,
        rows,
        f"{fold_col} int, intercept double, terms array<array<double>>",
    )
    terms = (
        (_fill_missing(name), col("terms")[index])
        for index, name in enumerate(INDICATORS)
    )
    margin = sum(
        ((value - term[0]) / term[1] * term[2] for value, term in terms),
        col("intercept"),
    )
    return (
        Lookup.of_stored(table, fold_col)
        .attach(claims, "inner")
        .withColumn("probability", _sigmoid(margin))
    )


def _build_scaled_features(
    problem: LogisticProblem, names: Sequence[str]
) -> tuple[Feature, ...]:
    return tuple(map(Feature, names, problem.means, problem.scales))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _fill_missing(feature: str) -> Column:
    """Replace null feature values with 0 before scaling."""
    return coalesce(feature, lit(0.0))
