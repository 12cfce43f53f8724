"""Reference random forest for checking results. It shares no code with the library."""

import math

import numpy as np


def predict_with_reference_forest(
    train_points: np.ndarray, labels: np.ndarray, test_points: np.ndarray, settings
) -> np.ndarray:
    """Return the fraction of positive training rows in each test point's leaf, averaged over all trees."""
    rng = np.random.default_rng(0)
    num_features = train_points.shape[1]
    max_features = {
        "all": num_features,
        "sqrt": int(math.sqrt(num_features)),
        "log2": int(math.log2(num_features)),
    }[settings.max_features]

    def predict_subtree(
        row_indices: np.ndarray, node_test_points: np.ndarray, depth: int
    ) -> np.ndarray:
        probabilities = np.full(len(node_test_points), labels[row_indices].mean())
        should_stop = (
            len(row_indices) < settings.min_samples_split
            or 0 < settings.max_depth <= depth
        )
        if should_stop or not len(node_test_points) or probabilities[0] in (0, 1):
            return probabilities
        candidate_features = rng.permutation(
            np.flatnonzero(np.ptp(train_points[row_indices], axis=0))
        )[:max_features]
        splits = [
            (
                *_find_best_split(
                    train_points[row_indices, candidate],
                    labels[row_indices],
                    settings.min_samples_leaf,
                ),
                candidate,
            )
            for candidate in candidate_features
        ]
        impurity, threshold, feature = min(splits, default=(math.inf, 0, 0))
        if impurity < math.inf:
            for compare in (np.less_equal, np.greater):
                mask = compare(node_test_points[:, feature], threshold)
                probabilities[mask] = predict_subtree(
                    row_indices[compare(train_points[row_indices, feature], threshold)],
                    node_test_points[mask],
                    depth + 1,
                )
        return probabilities

    samples = (
        rng.choice(len(train_points), len(train_points), settings.bootstrap)
        for _ in range(settings.n_estimators)
    )
    return np.mean(
        [predict_subtree(row_indices, test_points, 0) for row_indices in samples],
        axis=0,
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values)
    values, left_positives, left_size = (
        values[order],
        np.cumsum(labels[order])[:-1],
        np.arange(1, len(values)),
    )
    right_positives = labels.sum() - left_positives
    right_size = left_size[::-1]
    impurities = left_positives * (1 - left_positives / left_size) + right_positives * (
        1 - right_positives / right_size
    )
    impurities[
        (values[1:] == values[:-1])
        | (np.minimum(left_size, right_size) < min_samples_leaf)
    ] = math.inf
    best_index = impurities.argmin()
    return impurities[best_index], (values[best_index] + values[best_index + 1]) / 2
