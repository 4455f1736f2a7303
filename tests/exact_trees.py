"""Reference tree learners with exhaustive split search. Each fits on `x` and `y` and predicts on `x_test`."""

import math

import numpy as np


def predict_exact_tree(x, y, x_test, depth=30, min_split=2, rng=None, orders=None):
    """Fit a regression tree and predict on `x_test`.

    With `rng`, each node samples sqrt(n_features) features. `orders` holds the row indices sorted by each feature.
    """
    orders = x.T.argsort(axis=1) if orders is None else orders
    n_rows = orders.shape[1]
    predictions = np.full(len(x_test), mean := y[orders[0]].mean())
    if not depth or n_rows < min_split:
        return predictions
    features = (
        rng.permutation(len(orders))[: math.isqrt(len(orders))]
        if rng
        else np.arange(len(orders))
    )
    values = x[orders[features], features[:, None]]
    left_counts = np.arange(1, n_rows)
    gains = (y - mean)[orders[features, :-1]].cumsum(axis=1) ** 2 / (
        left_counts * (n_rows - left_counts)
    )
    gains *= values[:, 1:] > values[:, :-1]
    best_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_idx, split_idx] > 0:
        left_masks = [
            rows[:, features[best_idx]]
            <= values[best_idx, split_idx : split_idx + 2].mean()
            for rows in (x, x_test)
        ]
        for train_mask, test_mask in (left_masks, map(np.logical_not, left_masks)):
            parent_orders = orders if depth > 1 else orders[:1]
            child_orders = parent_orders[train_mask[parent_orders]].reshape(
                len(parent_orders), -1
            )
            predictions[test_mask] = predict_exact_tree(
                x, y, x_test[test_mask], depth - 1, min_split, rng, child_orders
            )
    return predictions


def predict_exact_boosting(x, y, x_test, n_rounds, learning_rate, depth):
    """Return the staged predictions for `x_test`, one row per boosting round."""
    x_all = np.vstack([x, x_test])
    orders = x.T.argsort(axis=1)
    history = [np.full(len(x_all), y.mean())]
    for _ in range(n_rounds):
        history.append(
            history[-1]
            + learning_rate
            * predict_exact_tree(
                x, y - history[-1][: len(y)], x_all, depth, orders=orders
            )
        )
    return np.array(history)[1:, len(y) :]


def predict_exact_forest(x, y, x_test, n_trees=40):
    rng = np.random.default_rng(0)
    bootstrap_samples = rng.integers(len(y), size=(n_trees, len(y)))
    return np.mean(
        [
            predict_exact_tree(x[sample], y[sample], x_test, rng=rng)
            for sample in bootstrap_samples
        ],
        axis=0,
    )


def left_split_mask(values, threshold, missing_left):
    return np.where(np.isnan(values), missing_left, values <= threshold)


def penalised_gain(y, left_mask, penalty):
    """Compute the L2-regularised gain of a split, or of one split per row if `left_mask` is 2-D."""
    with np.errstate(invalid="ignore"):
        child_scores = sum(
            (mask @ y) ** 2 / (mask.sum(axis=-1) + penalty)
            for mask in (left_mask, ~left_mask)
        )
    return np.nan_to_num(child_scores - y.sum() ** 2 / (len(y) + penalty))


def find_best_penalised_split(x, y, penalty):
    """Return (gain, feature, threshold, missing_left) for the first best split, or (0.0,) if no split has any gain."""
    best_split = (0.0,)
    for feature, values in enumerate(x.T):
        thresholds = np.unique(values[~np.isnan(values)])
        for missing_left in (False, True):
            gains = penalised_gain(
                y, left_split_mask(values, thresholds[:, None], missing_left), penalty
            )
            if gains.max(initial=0) > best_split[0] + 1e-11:
                best_split = (
                    gains.max(),
                    feature,
                    thresholds[gains.argmax()],
                    missing_left,
                )
    return best_split


def predict_penalised_tree(x, y, x_test, depth, penalty):
    predictions = np.full(len(x_test), y.sum() / (len(y) + penalty))
    if depth and len(best_split := find_best_penalised_split(x, y, penalty)) > 1:
        train_mask, test_mask = (
            left_split_mask(rows[:, best_split[1]], *best_split[2:])
            for rows in (x, x_test)
        )
        for train_mask, test_mask in (
            (train_mask, test_mask),
            (~train_mask, ~test_mask),
        ):
            predictions[test_mask] = predict_penalised_tree(
                x[train_mask], y[train_mask], x_test[test_mask], depth - 1, penalty
            )
    return predictions


def predict_penalised_boosting(x, y, x_test, n_rounds, learning_rate, depth, penalty):
    x_all = np.vstack([x, x_test])
    predictions = np.full(len(x_all), y.mean())
    for _ in range(n_rounds):
        predictions += learning_rate * predict_penalised_tree(
            x, y - predictions[: len(y)], x_all, depth, penalty
        )
    return predictions[len(y) :]
