"""Reference NumPy implementations of the models, independent of the library code."""

import numpy as np
import pandas as pd

CALENDAR_TERMS = ["is_weekend", *(f"month_{month:02d}" for month in range(2, 13))]


def build_design_matrix(days: pd.DataFrame, feature_cols: list[str]) -> np.ndarray:
    """Stack the intercept, features, weekend indicator and February to December month dummies."""
    dates = pd.DatetimeIndex(days["date"])
    indicators = [dates.weekday > 4, *(dates.month == month for month in range(2, 13))]
    return np.column_stack(
        [np.ones(len(days)), *(days[name] for name in feature_cols), *indicators]
    ).astype(float)


def predict_probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x * weights).sum(axis=1)))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(80):
        p = predict_probability(x, weights)
        gradient = x.T @ (p - y) + penalty @ weights
        weights -= 0.5 * np.linalg.solve(
            x.T @ (x * (p * (1 - p))[:, None]) + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return weights


def fit_city_classifiers(
    train_df: pd.DataFrame, feature_cols: list[str]
) -> dict[str, np.ndarray]:
    return {
        city: fit_logistic(
            build_design_matrix(days, feature_cols),
            days["is_pollution"].to_numpy(float),
        )
        for city, days in train_df.groupby("city")
        if days["is_pollution"].nunique() == 2
    }


def score_days(
    days: pd.DataFrame, models: dict[str, np.ndarray], feature_cols: list[str]
) -> pd.DataFrame:
    days = days[days["city"].isin(models)]
    weights = np.array([models[city] for city in days["city"]])
    return days.assign(
        prob=predict_probability(build_design_matrix(days, feature_cols), weights)
    )


def auc(days: pd.DataFrame) -> float:
    """Compute ROC AUC by comparing every positive (pollution) day with every negative day."""
    positives, negatives = (
        days["prob"][days["is_pollution"] == label].to_numpy() for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return np.nan
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def fit_min_norm_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    centred = (x - x.mean(axis=0))[:, 1:].round(12)
    slopes = np.linalg.pinv(centred, rcond=1e-9) @ (y - y.mean())
    return np.r_[y.mean() - slopes @ x.mean(axis=0)[1:], slopes]


def multinomial_probabilities(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a softmax regression and return one probability column per observed class, in ascending class order."""
    y = (labels[:, None] == np.unique(labels)).astype(float)
    k, n_features = y.shape[1], x.shape[1]
    penalty = np.tile([0.0] + [1.0] * (n_features - 1), k)
    weights = np.zeros(k * n_features)
    for _ in range(60):
        exp_logits = np.exp(x @ weights.reshape(k, n_features).T)
        p = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = ((p - y).T @ x).ravel() + penalty * weights
        hessian_blocks = [
            [x.T @ (x * (p[:, a] * ((a == b) - p[:, b]))[:, None]) for b in range(k)]
            for a in range(k)
        ]
        weights -= (
            0.5
            * np.linalg.pinv(np.block(hessian_blocks) + np.diag(penalty), rcond=1e-12)
            @ gradient
        )
    assert np.abs(gradient).max() < 1e-5
    return p


def svm_objective(x: np.ndarray, signs: np.ndarray, weights: np.ndarray) -> float:
    sample_weights = len(signs) / (
        2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    )
    return weights[1:] @ weights[1:] / 2 + sample_weights @ np.maximum(
        0, 1 - signs * (x @ weights)
    )


def fit_svm(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit a linear SVM by majorisation: each step minimises a quadratic upper bound on the hinge loss."""
    sample_weights = len(signs) / (
        2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    )
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(400):
        residual = np.maximum(np.abs(1 - signs * (x @ weights)), 1e-7)
        curvature = sample_weights / (2 * residual)
        weights = np.linalg.solve(
            x.T @ (x * curvature[:, None]) + penalty,
            x.T @ (curvature * signs * (1 + residual)),
        )
    return weights
