"""Fit small models to a bounded sample: logistic regression and a linear-chain CRF."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_map_weights(
    loss_fn: Callable[[np.ndarray], tuple], prior: np.ndarray
) -> np.ndarray:
    """Find the MAP weights for a convex loss and a unit-variance normal prior with mean ``prior``.

    ``loss_fn`` returns the loss and its gradient. Weights that the data do not constrain keep
    their prior values. Optimisation uses BFGS with a backtracking line search.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss_fn(weights)
        return value + np.sum((weights - prior) ** 2) / 2, gradient + weights - prior

    identity = np.eye(len(prior))
    weights, (value, gradient), inv_hessian = prior, objective(prior), identity
    for _ in range(MAX_ITERATIONS):
        step = -inv_hessian @ gradient
        if -gradient @ step < TOLERANCE * (1 + value):
            break
        while (trial := objective(weights + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        grad_delta = trial[1] - gradient
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        weights, (value, gradient) = weights + step, trial
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and return its weights."""

    def log_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        value = np.sum(np.logaddexp(0, logits) - labels * logits)
        return value, (sigmoid(logits) - labels) @ features

    return fit_map_weights(log_loss, prior)


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain conditional random field over the labels 0 and 1.

    A label sequence scores ``features @ weights`` for each item labelled 1, plus
    ``transitions[a, b]`` wherever label ``b`` follows label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence delimited by ``offsets``. Ties resolve to label 1."""
        scores = (features @ self.weights).tolist()
        paths = (self._viterbi(scores[start:end]) for start, end in pairwise(offsets))
        return np.array([label for path in paths for label in path], bool)

    def fitted(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit a new model to equal-length sequences (rows of ``labels``) with this one as prior."""

        def build_model(params: np.ndarray) -> Self:
            return type(self)(params[:-4], params[-4:].reshape(2, 2))

        prior = np.append(self.weights, self.transitions)
        return build_model(
            fit_map_weights(
                lambda params: build_model(params).loss(features, labels), prior
            )
        )

    def loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using forward-backward."""
        emissions = (features @ self.weights)[..., None] * [0, 1]
        forward = emissions.copy()
        backward = emissions.copy()
        for pos in range(1, labels.shape[1]):
            incoming = forward[:, pos - 1, :, None] + self.transitions
            outgoing = backward[:, -pos, None, :] + self.transitions
            forward[:, pos] += np.logaddexp(incoming[:, 0], incoming[:, 1])
            backward[:, -pos - 1] += np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        log_partition = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        forward -= log_partition[:, None, None]

        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.append(np.tensordot(labels, features), transition_counts)
        positive_marginals = np.exp(forward + backward - emissions)[..., 1]
        pair_marginals = np.exp(
            forward[:, :-1, :, None] + self.transitions + backward[:, 1:, None, :]
        )
        expected = np.append(
            np.tensordot(positive_marginals, features), pair_marginals.sum(axis=(0, 1))
        )
        return (
            log_partition.sum() - observed @ np.append(self.weights, self.transitions),
            expected - observed,
        )

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (t00, t01), (t10, t11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (best_1 + t10 >= best_0 + t00, best_1 + t11 >= best_0 + t01)
            )
            best_0, best_1 = (
                max(best_1 + t10, best_0 + t00),
                max(best_1 + t11, best_0 + t01) + score,
            )
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]
