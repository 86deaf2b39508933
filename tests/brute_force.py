"""Brute-force k-NN reference implementation, used to verify the distributed model."""

import numpy as np
import pandas as pd

from fadeline.schema import FEATURES, CYCLE_KEY, LABEL


def standardise(
    train: pd.DataFrame, rows: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    observed = train[list(features)].astype(float).dropna(axis=1, how="all")
    imputed = observed.fillna(observed.median())
    scale = imputed.std(ddof=0).where(imputed.nunique() > 1, 1.0)
    return (
        (rows[observed.columns].fillna(observed.median()) - imputed.mean()) / scale
    ).to_numpy()


def compute_distances(
    query: np.ndarray, vectors: np.ndarray, metric: str
) -> np.ndarray:
    diffs = np.abs(vectors - query)
    return (
        diffs.sum(axis=1)
        if metric == "manhattan"
        else np.sqrt((diffs * diffs).sum(axis=1))
    )


def predict(
    train, rows, k=3, weights="distance", metric="manhattan", features=FEATURES
):
    train = train.sort_values(list(CYCLE_KEY))
    train_vectors = standardise(train, train, features)
    labels = train[LABEL].to_numpy()
    predictions = []
    for query in standardise(train, rows, features):
        distances = compute_distances(query, train_vectors, metric)
        nearest = np.argsort(distances, kind="stable")[:k]
        if weights == "uniform":
            neighbour_weights = np.ones(len(nearest))
        elif distances[nearest[0]] == 0:
            neighbour_weights = distances[nearest] == 0
        else:
            neighbour_weights = 1 / distances[nearest]
        predictions.append(np.average(labels[nearest], weights=neighbour_weights))
    return np.array(predictions)


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - predicted) ** 2)))
