"""A small bidirectional LSTM that outputs one logit per time step.

The input and forget gates are coupled, so the cell state stays within [-1, 1] for any sequence
length. A skip connection links the inputs to the output. Batches are packed rather than padded:
each time step processes only the sequences that have not ended yet.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fleetlife.llm import arrays

Weights = dict[str, np.ndarray]


class _PackedSequences:
    """Time-major row indices of concatenated sequences, for the forward and backward directions."""

    def __init__(self, lengths: np.ndarray):
        seq_ids = arrays.lengths_to_segment_ids(lengths)
        time_steps = arrays.ranges(np.zeros_like(lengths), lengths)
        forward = np.lexsort([seq_ids, -lengths[seq_ids], time_steps])
        backward = forward + (lengths[seq_ids] - 1 - 2 * time_steps)[forward]
        self.rows = np.stack([forward, backward])
        offsets = arrays.find_run_offsets(time_steps[forward]).tolist()
        self.steps = [slice(start, end) for start, end in pairwise(offsets)]


@dataclass(frozen=True)
class _ForwardCache:
    """Forward pass results, with activations indexed by direction and packed row."""

    packing: _PackedSequences
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A bidirectional LSTM. The first axis of the recurrent weights is the direction."""

    weights: Weights

    @classmethod
    def initial(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> "BiLstm":
        shapes = {
            "input": (2, n_inputs, 3 * n_hidden),
            "recurrent": (2, n_hidden, 3 * n_hidden),
            "output": (2, n_hidden, 1),
            "direct": (n_inputs,),
        }
        return cls(
            {k: rng.normal(0, 0.1, v).astype(np.float32) for k, v in shapes.items()}
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of `inputs`, a concatenation of sequences of the given lengths."""
        return self._forward(inputs, lengths).logits

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        cache = self._forward(inputs, lengths)
        rows = cache.packing.rows
        steps = cache.packing.steps
        d_logits = (_sigmoid(cache.logits) - labels) / len(labels)
        forget_gate, output_gate, candidate = np.split(cache.gates, 3, axis=2)
        prev_cells = np.zeros_like(cache.cells)
        prev_states = np.zeros_like(cache.states)
        for prev_step, step in pairwise(steps):
            prev_cells[:, step] = cache.cells[:, _previous_step_slice(prev_step, step)]
            prev_states[:, step] = cache.states[
                :, _previous_step_slice(prev_step, step)
            ]

        tanh_cells = np.tanh(cache.cells)
        cell_derivs = output_gate * (1 - tanh_cells**2)
        gate_derivs = (prev_cells - candidate) * forget_gate * (
            1 - forget_gate
        ), tanh_cells * output_gate * (1 - output_gate)
        d_gates = np.concatenate(
            [*gate_derivs, (1 - forget_gate) * (1 - candidate**2)], axis=2
        )
        d_states = d_logits[rows][:, :, None] * self.weights["output"].mT
        d_cells = np.zeros_like(d_states)
        for prev_step, step in reversed(list(pairwise([None, *steps]))):
            d_cell = d_cells[:, step] + d_states[:, step] * cell_derivs[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_states[:, step], d_cell], axis=2
            )
            if prev_step:
                prev_rows = _previous_step_slice(prev_step, step)
                d_cells[:, prev_rows] = d_cell * forget_gate[:, step]
                d_states[:, prev_rows] += (
                    d_gates[:, step] @ self.weights["recurrent"].mT
                )
        return {
            "input": inputs[rows].mT @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "output": cache.states.mT @ d_logits[rows][:, :, None],
            "direct": d_logits @ inputs,
        }

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        packing = _PackedSequences(lengths)
        n_hidden = self.weights["recurrent"].shape[1]
        gates = inputs[packing.rows] @ self.weights["input"]
        cells, states = np.zeros((2, 2, len(inputs), n_hidden), gates.dtype)
        cell = state = np.zeros((2, len(lengths), n_hidden), gates.dtype)
        for step in packing.steps:
            gate = gates[:, step]
            n_active = step.stop - step.start
            gate += state[:, :n_active] @ self.weights["recurrent"]
            gate[..., :-n_hidden] = _sigmoid(gate[..., :-n_hidden])
            gate[..., -n_hidden:] = candidate = np.tanh(gate[..., -n_hidden:])
            cells[:, step] = cell = candidate + gate[..., :n_hidden] * (
                cell[:, :n_active] - candidate
            )
            states[:, step] = state = gate[..., n_hidden:-n_hidden] * np.tanh(cell)
        logits = inputs @ self.weights["direct"]
        for rows, outputs in zip(
            packing.rows, states @ self.weights["output"], strict=True
        ):
            logits[rows] += outputs[:, 0]
        return _ForwardCache(packing, gates, cells, states, logits)


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    n_hidden: int = 12,
    epochs: int = 10,
    batch_size: int = 32,
    learning_rate: float = 0.04,
    seed: int = 42,
) -> BiLstm:
    """Train on (inputs, boolean labels) pairs with Adam. Include a constant feature as the bias."""
    rng = np.random.default_rng(seed)
    model = BiLstm.initial(sequences[0][0].shape[1], n_hidden, rng)
    moments = {
        name: np.zeros((2, *w.shape), w.dtype) for name, w in model.weights.items()
    }
    indices = np.concatenate([rng.permutation(len(sequences)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(indices), batch_size), 1):
        batch = [sequences[i] for i in indices[start : start + batch_size]]
        inputs, labels = zip(*batch, strict=True)
        lengths = np.array([len(seq_labels) for seq_labels in labels])
        gradients = model.gradients(
            np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        step_size = (
            learning_rate
            * (1 - start / len(indices))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            model.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
    return model


def _previous_step_slice(prev_step: slice, step: slice) -> slice:
    """Return the rows of `prev_step` whose sequences are still active at `step`."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
