"""Maximum likelihood estimation of a cumulative logit model on a small sparse matrix."""

from __future__ import annotations

import numpy as np

from pricetrail.llm.ragged import RaggedArray

_MAX_SWEEPS = 500
_FULL_SWEEP_EVERY = 10
_SWEEPS_PER_STRIDE = 4
_TOLERANCE = 1e-4
# Trust region: a Newton step may change any row's score by at most this much.
_MAX_STEP_SIZE = 4.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _threshold_steps(
    cutpoints: np.ndarray, scores: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return a Newton step for each finite cutpoint, clipped to keep the cutpoints ordered."""
    gaps = np.diff(cutpoints)
    lower = sigmoid(cutpoints[labels] - scores)
    upper = sigmoid(cutpoints[labels + 1] - scores)
    gap_grad = (np.exp(-gaps) / -np.expm1(-gaps))[labels]
    gap_hess = gap_grad * (1 + gap_grad)

    def sum_by_cutpoint(from_below: np.ndarray, from_above: np.ndarray) -> np.ndarray:
        return (
            np.bincount(labels, from_below)[:-1] + np.bincount(labels, from_above)[1:]
        )

    grad = sum_by_cutpoint(upper - 1 - gap_grad, lower + gap_grad)
    hess = sum_by_cutpoint(
        upper * (1 - upper) + gap_hess, lower * (1 - lower) + gap_hess
    )
    max_step = np.minimum(gaps / 3, 1.0)
    return np.clip(-grad / (hess + 1e-9), -max_step[:-1], max_step[1:])


class _OrdinalSolver:
    """Coordinate descent solver. The parameter vector holds the weights, then the thresholds."""

    def __init__(
        self,
        slots: RaggedArray,
        values: np.ndarray,
        labels: np.ndarray,
        penalties: np.ndarray,
    ):
        self._slots = slots.values
        self._rows = slots.rows
        self._values = values
        self._levels = labels
        self._penalties = penalties
        n_features = len(penalties)
        by_feature = np.argsort(self._slots, kind="stable")
        self._columns = RaggedArray.of(
            by_feature, np.bincount(self._slots, minlength=n_features)
        )
        # Update the strongest features first, so those that only co-occur have no residual to fit.
        covariance = np.bincount(
            self._slots, values * (labels - labels.mean())[self._rows], n_features
        )
        self._order = np.argsort(-covariance, kind="stable")

    def _unpack(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, thresholds = np.split(parameters.copy(), [len(self._penalties)])
        scores = np.zeros(len(self._levels))
        np.add.at(scores, self._rows, self._values * weights[self._slots])
        return weights, np.array([-np.inf, *thresholds, np.inf]), scores

    def loss(self, parameters: np.ndarray) -> float:
        weights, cutpoints, scores = self._unpack(parameters)
        if (np.diff(cutpoints) <= 0).any():
            return np.inf
        lower = cutpoints[self._levels] - scores
        upper = cutpoints[self._levels + 1] - scores
        tail_loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper)
        return (
            tail_loss - np.log(-np.expm1(lower - upper))
        ).sum() + self._penalties @ weights**2 / 2

    def sweep(self, parameters: np.ndarray, is_full: bool) -> np.ndarray:
        """Take a damped Newton step for each weight, then for the thresholds.

        Unless ``is_full`` is set, only the active (non-zero) weights are updated.
        """
        weights, cutpoints, scores = self._unpack(parameters)
        for feature in (
            self._order if is_full else self._order[weights[self._order] > 0]
        ):
            rows = self._rows[self._columns[feature]]
            x = self._values[self._columns[feature]]
            label = self._levels[rows]
            score = scores[rows]
            penalty = self._penalties[feature]
            lower = sigmoid(cutpoints[label] - score)
            upper = sigmoid(cutpoints[label + 1] - score)
            grad = x @ (1 - lower - upper) + penalty * weights[feature]
            hess = (x * x) @ (lower * (1 - lower) + upper * (1 - upper)) + penalty
            damping = abs(grad) * x.max(initial=0) / _MAX_STEP_SIZE
            step = max(-grad / (hess + damping + 1e-9), -weights[feature])
            weights[feature] += step
            scores[rows] += step * x
        return np.concatenate(
            [
                weights,
                cutpoints[1:-1] + _threshold_steps(cutpoints, scores, self._levels),
            ]
        )


def fit_ordinal(
    slots: RaggedArray, values: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds, with a per-weight L2 penalty.

    ``slots`` holds each row's feature indices and ``values`` their positive values. ``labels`` are
    zero-based ordinal classes, each of which must occur. Uses coordinate descent. Weights and
    thresholds have to grow together, so each sweep is followed by a line search along the
    direction of the last few sweeps.
    """
    solver = _OrdinalSolver(slots, values, labels, penalties)
    n_features = len(penalties)
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    history = [np.concatenate([np.zeros(n_features), np.log(cdf / (1 - cdf))])]
    for sweep in range(_MAX_SWEEPS):
        is_full = sweep % _FULL_SWEEP_EVERY == 0
        best = solver.sweep(history[-1], is_full)
        loss = solver.loss(best)
        step = best - history[-_SWEEPS_PER_STRIDE:][0]
        while True:
            candidate = best + step
            candidate[:n_features] = np.maximum(candidate[:n_features], 0)
            if (candidate_loss := solver.loss(candidate)) >= loss:
                break
            best = candidate
            loss = candidate_loss
            step = 2 * step
        improvement = solver.loss(history[-_FULL_SWEEP_EVERY:][0]) - loss
        history.append(best)
        if is_full and improvement < _TOLERANCE * loss:
            break
    return tuple(np.split(history[-1], [n_features]))
