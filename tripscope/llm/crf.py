"""A linear-chain conditional random field (CRF) with binary labels.

With two labels, each forward-backward message is a scalar, the log-odds of label 1, so inference
can be vectorized across many sequences.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripscope.llm.arrays import positions_in_row, run_offsets

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with feature ``weights`` for label 1 and ``transitions[from, to]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return P(label = 1) at each position of the sequences delimited by ``offsets``."""
        emissions, forward, backward = self._messages(
            features, _indices_by_step(offsets)
        )
        return _sigmoid(forward + backward - emissions)

    def _messages(
        self, features: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the emission, forward and backward log-odds at each position.

        The forward and backward values both include the position's own emission score.
        """
        emissions = features @ self.weights
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in steps:
            forward[indices] += _log_odds_message(
                forward[indices - 1], self.transitions
            )
        for indices in reversed(steps):
            backward[indices - 1] += _log_odds_message(
                backward[indices], self.transitions.T
            )
        return emissions, forward, backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood.

    The regularization term is ``l2_penalty`` / 2 times the squared norm of the parameters.
    """
    steps = _indices_by_step(offsets)
    non_initial = np.flatnonzero(positions_in_row(offsets))
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(parameters)
        emissions, forward, backward = model._messages(features, steps)
        left = forward[non_initial - 1]
        right = backward[non_initial]
        joint = np.stack([0 * left, right, left, left + right]) + parameters[-4:, None]
        log_partition = (
            np.logaddexp(joint[0], joint[2]).sum()
            + np.logaddexp(0, forward[last_indices]).sum()
        )
        joint = np.exp(joint - joint.max(axis=0))
        expected = np.concatenate(
            [
                _sigmoid(forward + backward - emissions) @ features,
                (joint / joint.sum(axis=0)).sum(1),
            ]
        )
        loss = (
            log_partition
            - parameters @ observed
            + l2_penalty / 2 * parameters @ parameters
        )
        return loss, expected - observed + l2_penalty * parameters

    return build_model(_minimize_bfgs(loss_and_gradient, np.zeros(len(observed))))


def _indices_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Group the indices of all sequences by time step, skipping the first step."""
    positions = positions_in_row(offsets)
    order = np.argsort(positions, kind="stable")
    return np.split(order, run_offsets(positions[order])[1:-1])[1:]


def _log_odds_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the log-odds message passed from a position to its neighbour."""
    to_zero, to_one = (
        np.logaddexp(from_zero, log_odds + from_one)
        for from_zero, from_one in transitions.T
    )
    return to_one - to_zero


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with backtracking line search.

    ``objective`` must return both its value and its gradient.
    """
    value, gradient = objective(point)
    identity = np.eye(len(point))
    inverse_hessian = identity
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * max(value, 1):
            break
        step /= max(np.linalg.norm(step), 1)
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        factor = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = factor @ inverse_hessian @ factor.T + np.outer(step, step) / (
            step @ grad_delta
        )
    return point
