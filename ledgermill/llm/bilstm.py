"""A small character-level BiLSTM-CRF (Lample et al., 2016) implemented in NumPy.

The model runs on every character of a corpus, so it uses cheap activations: clipped linear gates and
a softsign output. Both directions are computed in the same array operations, vectorized over a batch
of windows. Input characters are byte values with shape (position, window).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np

from ledgermill.llm import crf


@dataclass(frozen=True)
class BiLstmNetwork:
    """BiLSTM-CRF model parameters.

    For each direction, ``gates`` maps (hidden state, character embedding, 1) to the input gate,
    forget gate, output gate and candidate cell state.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    def decode(self, characters: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded labels for each window."""
        return crf.viterbi(self.emit(characters), self.transitions)

    def emit(self, characters: np.ndarray) -> np.ndarray:
        """Compute emission scores with shape (position, label, window)."""
        emissions = np.zeros(
            (len(characters), len(self.transitions), characters.shape[1]),
            self.gates.dtype,
        )
        for position, (_, _, _, hidden) in enumerate(self._steps(characters)):
            forward_scores, backward_scores = self.readout @ hidden
            emissions[position] += forward_scores
            emissions[-position - 1] += backward_scores
        return emissions

    def gradients(self, characters: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute each parameter's negative log-likelihood gradient using backpropagation through time."""
        activations = [
            [values.copy() for values in step] for step in self._steps(characters)
        ]
        inputs, gates, cells, hidden = map(np.stack, zip(*activations))
        scores = self.readout @ hidden
        d_scores, d_transitions = crf.gradients(
            scores[:, 0] + scores[::-1, 1], self.transitions, labels
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(hidden.dtype)

        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        softsign_scale = 1 / (1 + np.abs(cells))
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        # Local derivative of each gate, zeroed where clipped. The loop multiplies in the upstream gradient.
        d_gates = np.stack(
            [candidate, prev_cells, cells * softsign_scale, input_gate], axis=2
        )
        d_gates *= (np.abs(gates) < 1) & (gates != 0)
        d_hidden = self.readout.mT @ d_scores
        d_hidden_d_cell = output_gate * softsign_scale * softsign_scale
        d_inputs = np.zeros_like(inputs)
        d_cell = np.zeros_like(cells[0])
        n_units = cells.shape[2]
        for position in reversed(range(len(characters))):
            d_cell += d_hidden[position] * d_hidden_d_cell[position]
            d_gates[position] *= np.stack(
                [d_cell, d_cell, d_hidden[position], d_cell], axis=1
            )
            np.matmul(
                self.gates.mT,
                d_gates[position].reshape(2, 4 * n_units, -1),
                out=d_inputs[position],
            )
            d_cell *= forget_gate[position]
            d_hidden[position - 1] += d_inputs[position, :, :n_units]

        d_embedded = np.moveaxis(
            d_inputs[:, 0, n_units:-1] + d_inputs[::-1, 1, n_units:-1], 1, 0
        )
        d_embedding = np.stack(
            [np.bincount(characters.ravel(), row.ravel(), 256) for row in d_embedded]
        )
        d_weights = d_gates.reshape(len(characters), 2, 4 * n_units, -1) @ inputs.mT
        return [
            d_embedding,
            d_weights.sum(axis=0),
            (d_scores @ hidden.mT).sum(axis=0),
            d_transitions,
        ]

    def _steps(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's inputs, gates, cell state and hidden state for both directions.

        The yielded arrays are reused between steps.
        """
        n_units = self.readout.shape[2]
        n_windows = characters.shape[1]
        dtype = self.gates.dtype
        inputs = np.ones((2, self.gates.shape[2], n_windows), dtype)
        gates = np.empty((2, 4, n_units, n_windows), dtype)
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 1, 0)
        cells, hidden, scratch = np.zeros((3, 2, n_units, n_windows), dtype)
        embedded = self.embedding.take(characters, axis=1)
        for position in range(len(characters)):
            inputs[:, :n_units] = hidden
            inputs[0, n_units:-1], inputs[1, n_units:-1] = (
                embedded[:, position],
                embedded[:, -position - 1],
            )
            np.matmul(self.gates, inputs, out=gates.reshape(2, -1, n_windows))
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            candidate.clip(-1, 1, out=candidate)
            cells *= forget_gate
            cells += np.multiply(input_gate, candidate, out=scratch)
            np.add(np.abs(cells, out=scratch), 1, out=scratch)
            np.divide(np.multiply(output_gate, cells, out=hidden), scratch, out=hidden)
            yield inputs, gates, cells, hidden


def init_network(
    n_labels: int, rng: np.random.Generator, n_units: int = 12, embedding_dim: int = 8
) -> BiLstmNetwork:
    """Initialize a network with random weights, half-open gates and a high forget-gate bias to retain cell state."""
    gates = rng.normal(0, 0.1, (2, 4, n_units, n_units + embedding_dim + 1))
    gates[:, 3] *= 3
    gates[..., -1] = np.array([0.5, 0.8, 0.6, 0])[:, None]
    embedding = rng.normal(0, 0.5, (embedding_dim, 256))
    readout = rng.normal(0, 0.3, (2, n_labels, n_units))
    network = BiLstmNetwork(
        embedding, gates.reshape(2, 4 * n_units, -1), readout, np.eye(n_labels) * 2
    )
    return BiLstmNetwork(*(param.astype(np.float32) for param in astuple(network)))


def train(
    characters: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    n_steps: int,
    window_size: int = 64,
    batch_size: int = 48,
) -> BiLstmNetwork:
    """Train a network on random windows of one long labelled text. A fixed seed makes the result deterministic."""
    rng = np.random.default_rng(0)
    network = init_network(n_labels, rng)
    optimizer = crf.Adam(
        [network.embedding, network.gates, network.readout, network.transitions]
    )
    for step in range(n_steps):
        indices = (
            np.arange(window_size)[:, None]
            + rng.integers(len(characters), size=batch_size)
        ) % len(characters)
        grads = network.gradients(characters[indices], labels[indices])
        # Normalize the gradient to unit norm so that an occasional spike cannot undo training progress.
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads)) + 1e-6
        optimizer.step(
            [grad / grad_norm for grad in grads], 0.03 * min(1, 2 - 2 * step / n_steps)
        )
    return network
