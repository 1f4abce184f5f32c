"""A bidirectional LSTM (Hochreiter and Schmidhuber 1997) for sequence labelling.

Variable-length sequences are packed rather than padded: they are sorted by descending length, so
the active sequences at each time step form a prefix of the batch. Every array in the recurrence has
a leading axis of size two, for the forward and backward directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from tillgate.llm.text import counts_to_offsets, index_within_groups


class _StepCache(NamedTuple):
    """The activations of one time step, with the input ``rows`` read in each direction."""

    rows: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    cell_before: np.ndarray
    state_before: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """LSTM weights. The last axis holds the input, forget and output gates, then the candidate."""

    entry: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    readout: np.ndarray

    @classmethod
    def initial(cls, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> BiLstm:
        """Initialise small random weights, a forget-gate bias of one, and a zero output layer."""
        input_weights = rng.normal(0, 0.05, (2, n_inputs, 4 * n_hidden))
        recurrent_weights = rng.normal(0, 0.1, (2, n_hidden, 4 * n_hidden))
        bias = np.tile(np.repeat([0, 1, 0, 0], n_hidden), (2, 1, 1))
        weights = (input_weights, recurrent_weights, bias, np.zeros((2, n_hidden, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All weight arrays, in the same order as their gradients."""
        return (self.entry, self.recurrent, self.bias, self.readout)

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a logit per row of ``inputs``, a concatenation of sequences of ``lengths``."""
        return self._read_out(self._run(inputs, lengths), len(inputs))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed log loss, using backpropagation through time."""
        steps = list(self._run(inputs, lengths))
        errors = (_sigmoid(self._read_out(steps, len(inputs))) - labels).astype(
            inputs.dtype
        )
        d_input_weights, d_recurrent, d_bias, d_readout = gradients = [
            np.zeros_like(w) for w in self.weights
        ]
        d_states, d_cells = np.zeros(
            (2, 2, len(lengths), self.readout.shape[1]), inputs.dtype
        )
        for step in reversed(steps):
            n_active = step.rows.shape[1]
            error = errors[step.rows][..., None]
            input_gate, forget_gate, output_gate = np.split(step.gates, 3, axis=-1)
            d_state = d_states[:, :n_active] + error * self.readout.mT
            d_cell = d_cells[:, :n_active] + d_state * output_gate * (
                1 - step.squashed_cell**2
            )
            d_input_gate = d_cell * step.proposal
            d_forget_gate = d_cell * step.cell_before
            d_gates = np.concatenate(
                [d_input_gate, d_forget_gate, d_state * step.squashed_cell], -1
            )
            d_candidate = d_cell * input_gate * (1 - step.proposal**2)
            d_preact = np.concatenate(
                [d_gates * step.gates * (1 - step.gates), d_candidate], -1
            )
            d_input_weights += inputs[step.rows].mT @ d_preact
            d_recurrent += step.state_before.mT @ d_preact
            d_bias += d_preact.sum(axis=1, keepdims=True)
            d_readout += step.state.mT @ error
            d_states[:, :n_active], d_cells[:, :n_active] = (
                d_preact @ self.recurrent.mT,
                d_cell * forget_gate,
            )
        return gradients

    def _run(self, inputs: np.ndarray, lengths: np.ndarray) -> Iterator[_StepCache]:
        n_hidden = self.readout.shape[1]
        state = cell = np.zeros((2, len(lengths), n_hidden), inputs.dtype)
        for rows in _rows_by_step(lengths):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preact = inputs[rows] @ self.entry + prev_state @ self.recurrent + self.bias
            gates = _sigmoid(preact[..., : 3 * n_hidden])
            candidate = np.tanh(preact[..., 3 * n_hidden :])
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=-1)
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            state = output_gate * tanh_cell
            yield _StepCache(
                rows, gates, candidate, prev_cell, prev_state, tanh_cell, state
            )

    def _read_out(self, steps: Iterable[_StepCache], n_rows: int) -> np.ndarray:
        logits = np.zeros(n_rows)
        for step in steps:
            np.add.at(logits, step.rows, (step.state @ self.readout)[..., 0])
        return logits


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    network: BiLstm,
    rng: np.random.Generator,
    updates: int = 400,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> None:
    """Train in place on (inputs, labels) pairs, using Adam with linear learning-rate decay."""
    # Bucket sequences by length so that few time steps run on a nearly empty batch.
    by_length = sorted(
        sequences, key=lambda sequence: len(sequence[1]) + 4 * rng.random()
    )
    batches = list(batched(by_length, batch_size))
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network.weights] for _ in range(2)
    )
    for update in range(updates if batches else 0):
        if update % len(batches) == 0:
            rng.shuffle(batches)
        inputs, labels = zip(*batches[update % len(batches)], strict=True)
        lengths = np.array([len(sequence_labels) for sequence_labels in labels])
        gradients = network.gradients(
            np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        bias_correction = np.sqrt(1 - 0.99 ** (update + 1)) / (1 - 0.9 ** (update + 1))
        step_size = learning_rate * bias_correction * (1 - update / updates)
        param_states = zip(
            network.weights, gradients, first_moments, second_moments, strict=True
        )
        for weight, gradient_sum, first_moment, second_moment in param_states:
            gradient = gradient_sum / lengths.sum()
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _rows_by_step(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for both directions at each time step, longest sequence first."""
    step = index_within_groups(lengths)
    seq_length = np.repeat(lengths, lengths)
    forward = np.lexsort([-seq_length, step])
    rows = np.stack([forward, forward + (seq_length - 1 - 2 * step)[forward]])
    return (
        rows[:, start:end]
        for start, end in pairwise(counts_to_offsets(np.bincount(step)))
    )
