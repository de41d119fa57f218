"""A small bidirectional LSTM for binary sequence labelling.

Sequences are concatenated into one matrix. Each time step advances all unfinished sequences in both
directions at once, so no padding is needed.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_DIRECTIONS = np.array([[0], [1]])


class Sequences(NamedTuple):
    """A batch of sequences, stored as concatenated feature rows and per-sequence lengths."""

    features: np.ndarray
    lengths: np.ndarray


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a logistic output over all three."""

    def __init__(
        self, input_size: int, dense: int = 32, hidden: int = 16, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        self.weights = {
            "dense": init_weights(input_size, dense, fan_in=input_size),
            "dense_bias": np.zeros(dense, np.float32),
            "input": init_weights(2, dense, 4 * hidden, fan_in=dense),
            "recurrent": init_weights(2, hidden, 4 * hidden, fan_in=4 * hidden),
            "gate_bias": np.zeros((2, 1, 4 * hidden), np.float32),
            "output": init_weights(dense + 2 * hidden, fan_in=dense + 2 * hidden),
        }

    def logits(self, batch: Sequences) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return self._forward(batch, None) @ self.weights["output"]

    def train(
        self,
        batches: Iterable[tuple[Sequences, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Minimize cross-entropy with Adam for ``steps`` batches, decaying the learning rate to 0."""
        first_moment = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second_moment = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step, (batch, labels) in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, labels).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                self.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-7)
                )

    def gradients(self, batch: Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy using backpropagation through time."""
        w, trace = self.weights, []
        activations = self._forward(batch, trace)
        dense_size = w["dense"].shape[1]
        hidden = w["recurrent"].shape[1]
        dense = activations[:, :dense_size]
        d_logits = (_sigmoid(activations @ w["output"]) - labels) / max(1, len(labels))
        d_states = d_logits[:, None] * w["output"][dense_size:].reshape(2, 1, hidden)

        d_gates = np.zeros((2, len(dense), 4 * hidden), dense.dtype)
        prev_states = np.zeros_like(d_states)
        d_state, d_cell = np.zeros((2, 2, len(batch.lengths), hidden), dense.dtype)
        for (
            rows,
            state,
            cell,
            forget_gate,
            input_gate,
            output_gate,
            candidate,
            tanh_cell,
        ) in reversed(trace):
            num_active = rows.shape[1]
            d_h = d_states[_DIRECTIONS, rows] + d_state[:, :num_active]
            d_c = d_cell[:, :num_active] + d_h * output_gate * (1 - tanh_cell**2)
            d_gate = np.concatenate(
                [
                    d_c * cell * forget_gate * (1 - forget_gate),
                    d_c * candidate * input_gate * (1 - input_gate),
                    d_h * tanh_cell * output_gate * (1 - output_gate),
                    d_c * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = d_gate, state
            d_state[:, :num_active] = d_gate @ w["recurrent"].transpose(0, 2, 1)
            d_cell[:, :num_active] = d_c * forget_gate

        d_dense = (d_gates @ w["input"].transpose(0, 2, 1)).sum(axis=0)
        d_dense = (d_dense + np.outer(d_logits, w["output"][:dense_size])) * (dense > 0)
        return {
            "dense": batch.features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "input": dense.T @ d_gates,
            "recurrent": prev_states.transpose(0, 2, 1) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ activations,
        }

    def _forward(self, batch: Sequences, trace: list | None) -> np.ndarray:
        """Return each row's dense activations concatenated with both of its hidden states.

        If given, ``trace`` collects each time step's intermediate values for backpropagation.
        """
        w = self.weights
        hidden = w["recurrent"].shape[1]
        dense = np.maximum(batch.features @ w["dense"] + w["dense_bias"], 0)
        input_projection = dense @ w["input"] + w["gate_bias"]
        states = np.zeros((2, len(dense), hidden), dense.dtype)

        longest_first = np.argsort(-batch.lengths, kind="stable")
        lengths = batch.lengths[longest_first]
        ends = np.cumsum(batch.lengths)[longest_first]
        rows = np.stack([ends - lengths, ends - 1])
        state, cell = np.zeros((2, 2, len(lengths), hidden), dense.dtype)
        for num_active in np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist():
            rows = rows[:, :num_active]
            state = state[:, :num_active]
            cell = cell[:, :num_active]
            gate_logits = input_projection[_DIRECTIONS, rows] + state @ w["recurrent"]
            gates = _sigmoid(gate_logits[..., : 3 * hidden])
            candidate = np.tanh(gate_logits[..., 3 * hidden :])
            forget_gate, input_gate, output_gate = (
                gates[..., i * hidden : (i + 1) * hidden] for i in range(3)
            )
            new_cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(new_cell)
            if trace is not None:
                trace.append(
                    (
                        rows,
                        state,
                        cell,
                        forget_gate,
                        input_gate,
                        output_gate,
                        candidate,
                        tanh_cell,
                    )
                )
            state, cell = output_gate * tanh_cell, new_cell
            states[_DIRECTIONS, rows] = state
            rows = rows + 1 - 2 * _DIRECTIONS
        return np.hstack([dense, *states])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
