"""A small bidirectional LSTM in NumPy that predicts a probability for each time step."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

Example = tuple[np.ndarray, np.ndarray]

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


class BiLstm(NamedTuple):
    """A dense layer, one LSTM per direction, and a logistic output layer over all three."""

    embedding: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def random(cls, n_features: int, width: int, rng: np.random.Generator) -> BiLstm:
        shapes = (
            (n_features, width),
            (2, 2 * width, 4 * width),
            (2, 1, 4 * width),
            3 * width,
        )
        return cls(*(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes))

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project each feature row to an LSTM input embedding."""
        return np.tanh(features @ self.embedding)

    def predict(self, embedded: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return per-step probabilities for a batch of variable-length embedded sequences."""
        lengths = np.array(list(map(len, embedded)))
        inputs = np.concatenate(embedded)
        states = self._run(inputs, _schedule_time_steps(lengths), lambda *_: None)
        return np.split(_sigmoid(states @ self.output), lengths.cumsum()[:-1])

    def gradient(self, examples: Sequence[Example]) -> BiLstm:
        """Compute the mean log loss gradient on ``(features, labels)`` pairs, masking NaN labels."""
        features, labels = (np.concatenate(part) for part in zip(*examples))
        schedule = _schedule_time_steps(
            np.array([len(labels) for _, labels in examples])
        )
        inputs, cache = self.embed(features), []
        states = self._run(inputs, schedule, lambda *step: cache.append(step))
        d_logits = np.nan_to_num(_sigmoid(states @ self.output) - labels) / len(labels)

        d_inputs, *d_states = np.split(np.outer(d_logits, self.output), 3, axis=1)
        d_gates = np.zeros_like(self.gates)
        d_bias = np.zeros_like(self.gate_bias)
        d_hidden, d_cell = np.zeros(
            (2, 2, len(examples), inputs.shape[1]), inputs.dtype
        )
        for rows, (step_input, gates, prev_cell, tanh_cell) in zip(
            reversed(schedule), reversed(cache)
        ):
            n_active = rows.shape[1]
            i_gate, f_gate, o_gate, candidate = np.split(gates, 4, axis=2)
            d_h = d_hidden[:, :n_active] + np.stack(
                [d[r] for d, r in zip(d_states, rows)]
            )
            d_c = d_cell[:, :n_active] + d_h * o_gate * (1 - tanh_cell**2)
            d_activations = (
                d_c * (2 * candidate - 1),
                d_c * prev_cell,
                d_h * tanh_cell,
                2 * d_c * i_gate,
            )
            d_gate_logits = np.concatenate(d_activations, axis=2) * gates * (1 - gates)
            d_gates += step_input.mT @ d_gate_logits
            d_bias += d_gate_logits.sum(axis=1, keepdims=True)
            d_x, d_hidden[:, :n_active] = np.split(
                d_gate_logits @ self.gates.mT, 2, axis=2
            )
            d_cell[:, :n_active] = d_c * f_gate
            d_inputs[rows[0]] += d_x[0]
            d_inputs[rows[1]] += d_x[1]
        return BiLstm(
            features.T @ (d_inputs * (1 - inputs**2)),
            d_gates,
            d_bias,
            d_logits @ states,
        )

    def _run(
        self, inputs: np.ndarray, schedule: list[np.ndarray], on_step: Callable
    ) -> np.ndarray:
        """Return the concatenated input, forward state and backward state for each time step."""
        n_sequences = schedule[0].shape[1] if schedule else 0
        hidden = cell = np.zeros((2, n_sequences, inputs.shape[1]), inputs.dtype)
        forward = np.empty_like(inputs)
        backward = np.empty_like(inputs)
        for rows in schedule:
            n_active = rows.shape[1]
            step_input = np.concatenate([inputs[rows], hidden[:, :n_active]], axis=2)
            prev_cell = cell[:, :n_active]
            gates = _sigmoid(step_input @ self.gates + self.gate_bias)
            i_gate, f_gate, o_gate, candidate = np.split(gates, 4, axis=2)
            cell = f_gate * prev_cell + i_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            forward[rows[0]], backward[rows[1]] = hidden = o_gate * tanh_cell
            on_step(step_input, gates, prev_cell, tanh_cell)
        return np.concatenate([inputs, forward, backward], axis=1)


def train(
    network: BiLstm, batches: Iterable[Sequence[Example]], n_steps: int
) -> BiLstm:
    """Train in place for ``n_steps`` using Adam with weight decay and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, n_steps + 1), batches):
        learning_rate = _LEARNING_RATE * (1 - step / (n_steps + 1))
        for weights, grad, m, v in zip(
            network, network.gradient(batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-4
            weights -= learning_rate * (
                m / (1 - 0.9**step) / scale + _WEIGHT_DECAY * weights
            )
    return network


def _schedule_time_steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the forward and backward row indices for each time step, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    ends = lengths.cumsum()[order]
    lengths = lengths[order]
    start_rows = np.stack([ends - lengths, ends - 1])
    direction = np.array([[1], [-1]])
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [
        start_rows[:, :n_active] + step * direction
        for step, n_active in enumerate(batch_sizes)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
