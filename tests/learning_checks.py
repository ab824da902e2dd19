"""Brute-force reference implementations of the models, for data that fits in memory."""

import numpy as np
import pandas as pd

from hustings.sources.schemas import LABEL, MODEL_FEATURES
from hustings.statements import load_statement
from tests.comparison import run_sql


def load_standardized_splits(
    data_dir: str,
) -> tuple[pd.DataFrame, pd.DataFrame, list[str]]:
    """Return labelled train/test splits indexed by ``row_id``, and the features with training values."""
    standardized_df, prepared_df = (
        run_sql(load_statement(name), data_dir)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
        for name in ("standardize_features", "prepare_features")
    )
    standardized_df[LABEL] = prepared_df[LABEL]
    train = standardized_df[standardized_df.annee == 2017]
    test = standardized_df[standardized_df.annee == 2022]
    return train, test, [name for name in MODEL_FEATURES if train[name].notna().any()]


def get_nearest_neighbors(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str]
) -> dict[int, pd.Series]:
    """Return each test row's distances to its seven nearest neighbors, indexed by training row ID."""
    train_points = train[features].to_numpy(copy=True).copy(order="C")
    return {
        row_id: pd.Series(
            np.linalg.norm(train_points - test_point, axis=1), train.index
        )
        .sort_values(kind="stable")
        .head(7)
        for row_id, test_point in zip(test.index, test[features].to_numpy())
    }


class ReferenceLogisticRegression:
    """L2-regularised multinomial logistic regression, fitted with Newton's method."""

    def __init__(self, train: pd.DataFrame, features: list[str]):
        self.features = features
        self.classes = sorted(set(train[LABEL]))
        self._x = self._with_ones(train)
        self._truth = (train[LABEL].to_numpy()[:, None] == self.classes).astype(float)
        self.weights = np.zeros((len(self.classes), len(features) + 1))
        penalty = np.tile([*np.ones(len(features)), 0], len(self.classes))
        for _ in range(60):
            probs = _softmax(self._x @ self.weights.T)
            gradient = (
                (probs - self._truth).T @ self._x
            ).ravel() + penalty * self.weights.ravel()
            jacobian = probs[:, :, None] * (
                np.eye(len(self.classes)) - probs[:, None, :]
            )
            hessian = np.einsum(
                "nab,ni,nj->aibj", jacobian, self._x, self._x, optimize=True
            )
            hessian = hessian.reshape(len(gradient), -1) + np.diag(penalty + 1e-6)
            self.weights -= 0.5 * np.linalg.solve(hessian, gradient).reshape(
                self.weights.shape
            )

    def objective(self, weights: np.ndarray) -> float:
        """Return the regularised log loss for ``weights``, whose last column holds the intercepts."""
        true_class_probs = (_softmax(self._x @ weights.T) * self._truth).sum(axis=1)
        return -np.log(true_class_probs).sum() + (weights[:, :-1] ** 2).sum() / 2

    def probabilities(self, df: pd.DataFrame) -> pd.DataFrame:
        """Return the predicted class probabilities for each row."""
        probs = _softmax(self._with_ones(df) @ self.weights.T)
        return pd.DataFrame(probs, df.index, self.classes)

    def _with_ones(self, df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([df[self.features], np.ones(len(df))])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
