"""A log-bilinear model for next-symbol prediction, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(2012). Each context embedding is multiplied by a position-specific matrix, and the results sum to
the predicted embedding. A symbol's score is the dot product of its output embedding with that
prediction, plus a bias.

A window is a row of `CONTEXT_SIZE` symbols followed by the target symbol. Additional layers of
`CONTEXT_SIZE` inputs may precede them; the embeddings at each position are summed across layers.
"""

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np

CONTEXT_SIZE = 3

_NOISE_SAMPLES = 4
_NOISE_TABLE_SIZE = 1 << 16
# Small enough that a batch's scores against all symbols fit in one core's cache.
_SCORE_BATCH_SIZE = 128
_PREDICT_BATCH_SIZE = 4096


def _scatter_add_rows(
    out: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add each row of `updates` in place to the row of `out` given by `indices`.

    NumPy's scatter-add is fast only in one dimension; a complex view handles two columns at once.
    """
    if out.shape[1] % 2 == 0:
        pair_dtype = np.result_type(out.dtype, np.complex64)
        out, updates = out.view(pair_dtype), np.ascontiguousarray(
            updates, out.dtype
        ).view(pair_dtype)
    for column, column_updates in zip(out.T, updates.T):
        np.add.at(column, indices, column_updates)


def _log_sum_exp(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-sum-exp of `rows @ matrix`."""
    sums = np.empty(len(rows), rows.dtype)
    ones = np.ones(matrix.shape[1], rows.dtype)
    buffer = np.empty((_SCORE_BATCH_SIZE, matrix.shape[1]), rows.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(rows), _SCORE_BATCH_SIZE):
            batch = rows[start : start + _SCORE_BATCH_SIZE]
            scores = np.matmul(batch, matrix, out=buffer[: len(batch)])
            sums[start : start + len(batch)] = np.exp(scores, out=scores) @ ones
    log_sums = np.log(sums)
    overflowed = ~np.isfinite(sums)
    log_sums[overflowed] = np.logaddexp.reduce(rows[overflowed] @ matrix, axis=1)
    return log_sums


class LogBilinear(NamedTuple):
    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        frequencies: np.ndarray,
        width: int,
        rng: np.random.Generator,
        extra_inputs: int = 0,
    ) -> "LogBilinear":
        """Create a model whose initial predictions approximate the symbol frequencies.

        The `extra_inputs` are indexed after the symbols, start at zero and are never predicted.
        """
        inputs, outputs = rng.normal(0, 0.05, (2, len(frequencies), width))
        inputs = np.vstack([inputs, np.zeros((extra_inputs, width))])
        positions = np.tile(np.eye(width), (CONTEXT_SIZE, 1, 1))
        params = inputs, positions, outputs, np.log(frequencies)
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def shaped_like(self, flat_params: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape whose arrays are views of `flat_params`."""
        chunks = np.split(flat_params, np.cumsum([param.size for param in self]))
        return LogBilinear(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all symbols."""
        projected = self.inputs @ self.positions
        # Two extra rows let a single matmul add the bias and subtract the target symbol's score.
        augmented = np.vstack(
            [self.outputs.T, self.bias, np.ones_like(self.bias)]
        ).copy()
        log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _PREDICT_BATCH_SIZE):
            *context, targets = windows[start : start + _PREDICT_BATCH_SIZE].T
            terms = (
                projected[i % CONTEXT_SIZE].take(column, axis=0)
                for i, column in enumerate(context)
            )
            predicted = reduce(operator.iadd, terms)
            scores = np.einsum(
                "nw,nw->n", predicted, self.outputs.take(targets, axis=0)
            )
            rows = np.column_stack(
                [predicted, np.ones_like(scores), -scores - self.bias[targets]]
            )
            log_probs[start : start + len(targets)] = -_log_sum_exp(
                rows, augmented
            ).clip(min=0)
        return log_probs

    def gradient(
        self, windows: np.ndarray, noise: np.ndarray, log_expected_counts: np.ndarray
    ) -> "LogBilinear":
        """Compute the gradient of the mean NCE loss, given one column of `noise` per window.

        `log_expected_counts` is the log of each symbol's expected count in a noise column.
        """
        n_symbols, width = self.outputs.shape
        context = np.ascontiguousarray(windows[:, :-1].T, np.intp)
        context = context.reshape(-1, CONTEXT_SIZE, len(windows))
        candidates = np.vstack([windows[:, -1], noise]).astype(np.intp)
        embedded = reduce(
            operator.iadd, (self.inputs.take(layer, axis=0) for layer in context)
        )
        predicted = (embedded @ self.positions).sum(axis=0)
        candidate_embeddings = self.outputs.take(candidates, axis=0)
        log_odds = np.einsum("cnw,nw->cn", candidate_embeddings, predicted)
        log_odds += (self.bias - log_expected_counts).take(candidates)
        errors = 0.5 + 0.5 * np.tanh(0.5 * log_odds)
        errors[0] -= 1
        errors /= len(windows)
        grad_predicted = np.einsum("cn,cnw->nw", errors, candidate_embeddings)
        grad_embedded = (grad_predicted @ self.positions.mT.copy()).reshape(-1, width)
        grad_inputs = np.zeros_like(self.inputs)
        grad_outputs = np.zeros_like(self.outputs)
        for layer in context:
            _scatter_add_rows(grad_inputs, layer.ravel(), grad_embedded)
        for symbols, error in zip(candidates, errors):
            _scatter_add_rows(
                grad_outputs, symbols, np.einsum("n,nw->nw", error, predicted)
            )
        grad_bias = np.bincount(candidates.ravel(), errors.ravel(), n_symbols).astype(
            self.bias.dtype
        )
        return LogBilinear(
            grad_inputs, embedded.mT @ grad_predicted, grad_outputs, grad_bias
        )


class Trainer:
    """Trains a copy of a model with Adam, sampling noise symbols by frequency."""

    def __init__(
        self,
        model: LogBilinear,
        frequencies: np.ndarray,
        learning_rate: float,
        seed: int,
    ):
        self._parameters = model.flat()
        self.model = model.shaped_like(self._parameters)
        slots = np.ceil(frequencies * _NOISE_TABLE_SIZE).astype(np.intp)
        self._noise = np.repeat(np.arange(len(slots)), slots)
        self._expected = np.log(_NOISE_SAMPLES * slots / slots.sum()).astype(np.float32)
        self._rng = np.random.default_rng(seed)
        self._rate, self._steps = learning_rate, 0
        self._mean, self._square, self._room = (
            np.zeros_like(self._parameters) for _ in range(3)
        )

    def learn(self, windows: np.ndarray, batch_size: int) -> None:
        """Train for one pass over the windows in shuffled mini-batches."""
        order = self._rng.permutation(len(windows))
        for batch in np.array_split(order, max(1, len(order) // batch_size)):
            if len(batch):
                self._step(windows.take(batch, axis=0))

    def _step(self, windows: np.ndarray) -> None:
        noise = self._rng.choice(self._noise, (_NOISE_SAMPLES, len(windows)))
        gradient = self.model.gradient(windows, noise, self._expected).flat()
        self._steps += 1
        # Update in place: allocating a full parameter array costs more than the arithmetic on it.
        first_moment = self._mean
        second_moment = self._square
        buffer = self._room
        first_moment *= 0.9
        first_moment += np.multiply(gradient, 0.1, out=buffer)
        second_moment *= 0.99
        second_moment += np.multiply(buffer, buffer, out=buffer)
        bias_correction = (1 - 0.99**self._steps) ** 0.5
        np.sqrt(second_moment, out=buffer)
        buffer += 1e-4 * bias_correction
        np.divide(first_moment, buffer, out=buffer)
        buffer *= self._rate * bias_correction / (1 - 0.9**self._steps)
        self._parameters -= buffer
