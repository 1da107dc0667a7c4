"""Naive single-machine reference implementations for results that cannot be expressed in SQL."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from claimrisk.operators.indicators import INDICATORS
from claimrisk.queries.scores_sql import SCORED
from claimrisk.schemas import LABEL
from tests.support import connect_duckdb


def load_pandas_df(table_expr: str, data_dir: str) -> pd.DataFrame:
    """Load a SQL table expression into a pandas DataFrame indexed by claim id."""
    with connect_duckdb(data_dir) as connection:
        return (
            connection.sql(f"FROM {table_expr} ORDER BY claim_id")
            .df()
            .set_index("claim_id")
        )


def scored_claims(data_dir: str) -> pd.DataFrame:
    return load_pandas_df(SCORED, data_dir)


@dataclass
class Model:
    """L2-regularised logistic regression with balanced class weights, fitted by batch gradient descent."""

    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(cls, claims: pd.DataFrame) -> "Model":
        features = _build_feature_matrix(claims)
        labels = claims[LABEL].to_numpy()
        std = features.std(axis=0)
        model = cls(
            features.mean(axis=0),
            np.where(std > 1e-12, std, 1),
            np.zeros(len(INDICATORS) + 1),
        )
        design_matrix = model.terms(claims)
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        l2_penalty = np.append(np.ones(len(INDICATORS)), 0)
        step_size = 1 / (
            np.linalg.norm(design_matrix.T * weights @ design_matrix / 4, 2) + 1
        )
        while True:
            errors = 1 / (1 + np.exp(-design_matrix @ model.coefficients)) - labels
            gradient = (
                design_matrix.T @ (weights * errors) + l2_penalty * model.coefficients
            )
            if np.abs(gradient).max() < 1e-9:
                return model
            model.coefficients -= step_size * gradient

    def terms(self, claims: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                (_build_feature_matrix(claims) - self.mean) / self.scale,
                np.ones(len(claims)),
            ]
        )

    def probability(self, claims: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.terms(claims) * self.coefficients).sum(axis=1)))

    def measure(self, claims: pd.DataFrame) -> dict[str, float]:
        """Return the evaluation metrics. ROC AUC is computed over all pairs of fraudulent and legitimate claims."""
        probability = self.probability(claims)
        is_fraud = claims[LABEL].to_numpy() == 1
        tn, fp, fn, tp = np.bincount(2 * is_fraud + (probability > 0.5), minlength=4)
        concordance = np.sign(
            np.subtract.outer(probability[is_fraud], probability[~is_fraud])
        )
        return {
            "n_test": len(claims),
            "n_fraud_test": is_fraud.sum(),
            **{"tn": tn, "fp": fp, "fn": fn, "tp": tp},
            "precision_fraud": tp / max(tp + fp, 1),
            "recall_fraud": tp / max(tp + fn, 1),
            "f1_fraud": 2 * tp / max(2 * tp + fp + fn, 1),
            "mean_probability": probability.mean(),
            "roc_auc": (concordance.mean() + 1) / 2 if concordance.size else None,
        }


def compute_isotonic_rates(
    claim_counts: np.ndarray, fraud_counts: np.ndarray
) -> np.ndarray:
    """Fit isotonic regression by the max-min formula: at each i, max over start <= i of min over end >= i of the pooled rate."""
    fitted = np.zeros(len(claim_counts))
    for start in range(len(claim_counts)):
        rates = fraud_counts[start:].cumsum() / claim_counts[start:].cumsum()
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def _build_feature_matrix(claims: pd.DataFrame) -> np.ndarray:
    return claims[list(INDICATORS)].astype(float).fillna(0).to_numpy()
