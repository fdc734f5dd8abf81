"""In-memory reference implementations of the library's Spark computations, written for clarity."""

import hashlib
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd

from cohortkit.plans.students import (
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    VALID_RANGES,
)


def hash_keys(keys: pd.Series, salt: str) -> pd.Series:
    return keys.map(lambda key: hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest())


def shuffled(
    df: pd.DataFrame, salt: str, first: Sequence[str] = (), key: str = "record_id"
) -> pd.DataFrame:
    return df.assign(digest=hash_keys(df[key], salt)).sort_values([*first, "digest"])


def split(
    df: pd.DataFrame, stratified: bool = True, parts: int = 5
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training and holdout sets."""
    df, holdout_size = shuffled(df, "split"), math.ceil(len(df) / parts)
    holdout_df = df.head(holdout_size)
    if stratified:
        n_placed = math.floor(
            Fraction(holdout_size * int(df[LABEL].sum()), len(df)) + Fraction(1, 2)
        )
        class_samples = [
            df[df[LABEL] == 1].head(n_placed),
            df[df[LABEL] == 0].head(holdout_size - n_placed),
        ]
        holdout_df = pd.concat(class_samples)
    return df.drop(holdout_df.index), holdout_df.sort_values("record_id")


def folds(
    df: pd.DataFrame, n_folds: int, salt: str = "fold", first: Sequence[str] = (LABEL,)
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    df = shuffled(df, salt, first)
    return [
        (df.drop(df.index[fold::n_folds]), df.iloc[fold::n_folds])
        for fold in range(n_folds)
    ]


def z_scores(
    train_df: pd.DataFrame, df: pd.DataFrame, columns: Sequence[str]
) -> np.ndarray:
    x_train, x = (frame[list(columns)].to_numpy(float) for frame in (train_df, df))
    medians = np.nanmedian(x_train, axis=0)
    x_train, x = (
        np.where(np.isnan(values), medians, values) for values in (x_train, x)
    )
    stddevs = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    return (x - x_train.mean(axis=0)) / stddevs


def standardize_features(df: pd.DataFrame) -> np.ndarray:
    return z_scores(df, df, NUMERIC_FEATURES)


def build_feature_matrix(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    indicators = []
    for column in MODEL_FEATURES.one_hot:
        categories, counts = np.unique(train_df[column].dropna(), return_counts=True)
        indicators.append(
            df[column].fillna(categories[counts.argmax()]).to_numpy()[:, None]
            == categories
        )
    return np.column_stack(
        [z_scores(train_df, df, MODEL_FEATURES.numeric), *indicators]
    )


def logistic(
    x: np.ndarray, y: np.ndarray, scored: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit logistic regression with damped Newton steps and return probabilities for ``scored``."""
    x, scored = (
        np.column_stack([features, np.ones(len(features))]) for features in (x, scored)
    )
    penalty = np.diag([1 / c] * (x.shape[1] - 1) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + penalty @ weights
        if np.abs(gradient).max() < 1e-8:
            return 1 / (1 + np.exp(-scored @ weights))
        weights -= 0.8 * np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
    raise AssertionError("No convergence")


def predict_placement_scores(
    train_df: pd.DataFrame, df: pd.DataFrame, c: float = 1.0
) -> np.ndarray:
    x = build_feature_matrix(train_df, train_df)
    return logistic(
        x, train_df[LABEL].to_numpy(), build_feature_matrix(train_df, df), c
    )


def predict_least_squares(
    x: np.ndarray, y: np.ndarray, scored: np.ndarray, ridge: float = 0
) -> np.ndarray:
    centred = np.vstack([x - x.mean(axis=0), math.sqrt(ridge) * np.eye(x.shape[1])])
    target = np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    return (scored - x.mean(axis=0)) @ np.linalg.lstsq(centred, target, 1e-10)[
        0
    ] + y.mean()


def accuracy(labels: Sequence[int], scores: np.ndarray) -> float:
    return float(np.mean((scores > 0.5) == np.asarray(labels)))


def f1(labels: Sequence[int], scores: np.ndarray) -> float:
    labels = np.asarray(labels) == 1
    predicted = scores > 0.5
    return 2 * (labels & predicted).sum() / max(labels.sum() + predicted.sum(), 1)


def roc_area(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def platt(labels: np.ndarray, scores: np.ndarray, scored: np.ndarray) -> np.ndarray:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    x_train, x_eval = (
        (values[:, None] - scores.mean()) / scores.std() for values in (scores, scored)
    )
    with np.errstate(over="ignore"):
        return logistic(x_train, targets, x_eval, c=np.inf)


def isotonic_blocks(labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
    """Pool adjacent violators into blocks of (min score, max score, row count, positive count)."""
    blocks = []
    for score in np.unique(scores):
        min_score = score
        n = int((scores == score).sum())
        positives = int(labels[scores == score].sum())
        while blocks and Fraction(blocks[-1][3], blocks[-1][2]) >= Fraction(
            positives, n
        ):
            min_score, _, prev_n, prev_positives = blocks.pop()
            n = n + prev_n
            positives = positives + prev_positives
        blocks.append((min_score, score, n, positives))
    return blocks


def isotonic(labels: np.ndarray, scores: np.ndarray, scored: np.ndarray) -> np.ndarray:
    blocks = np.array(isotonic_blocks(labels, scores))
    return np.interp(
        scored, blocks[:, :2].ravel(), np.repeat(blocks[:, 3] / blocks[:, 2], 2)
    )


def squared_distances(
    x: np.ndarray, centroids: Sequence[Sequence[float]]
) -> np.ndarray:
    return ((x[:, None] - np.stack(centroids)) ** 2).sum(axis=2)


def inertia(x: np.ndarray, centroids: Sequence[Sequence[float]]) -> float:
    return squared_distances(x, centroids).min(axis=1).sum()


def lloyd_step(x: np.ndarray, centroids: Sequence[Sequence[float]]) -> np.ndarray:
    assignments = squared_distances(x, centroids).argmin(axis=1)
    return np.array(
        [x[assignments == cluster].mean(axis=0) for cluster in np.unique(assignments)]
    )


def best_inertia(x: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(x)]
        while len(centroids) < k:
            distances = squared_distances(x, centroids).min(axis=1)
            centroids.append(rng.choice(x, p=distances / distances.sum()))
        for _ in range(30):
            centroids = lloyd_step(x, centroids)
        inertias.append(inertia(x, centroids))
    return min(inertias)


def silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(x))
    for i, cluster in enumerate(labels):
        distances = np.linalg.norm(x - x[i], axis=1)
        if (labels == cluster).sum() > 1:
            a = distances[labels == cluster].sum() / ((labels == cluster).sum() - 1)
            b = min(
                distances[labels == other].mean() for other in set(labels) - {cluster}
            )
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def load_valid_scores(data_dir: str) -> pd.DataFrame:
    scores_df = pd.read_parquet(f"{data_dir}/model_scores.parquet").drop_duplicates()
    scores_df = scores_df[
        scores_df.true_label.isin([0, 1]) & scores_df.score.between(0, 1)
    ]
    return scores_df.assign(label=scores_df.true_label.astype(int))


def score_current_records(data_dir: str) -> pd.DataFrame:
    """Score the deduplicated current student records with a model trained on the graduates."""
    train_df, _ = split(pd.read_parquet(f"{data_dir}/graduates.parquet"))
    records_df = pd.read_parquet(
        f"{data_dir}/student_records.parquet"
    ).drop_duplicates()
    for name, bounds in VALID_RANGES.items():
        records_df[name] = records_df[name].where(
            records_df[name].between(bounds.low, bounds.high)
        )
    return records_df.assign(score=predict_placement_scores(train_df, records_df))
