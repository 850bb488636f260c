"""A bidirectional LSTM that scores each block of a page using all preceding and following blocks as context.

The design follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
Pages are batched as packed sequences (longest first, without padding), and both directions are computed together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from rosterflow.llm.batches import lengths_to_offsets, lengths_to_segment_ids
from rosterflow.llm.html.blocks import PATH_BUCKETS
from rosterflow.llm.html.features import (
    NUM_DENSE_FEATURES,
    WORD_BUCKETS,
    FeatureBags,
    Sequences,
)

Weights = dict[str, np.ndarray]

_PATH_WIDTH, _WORD_WIDTH, _STATE = 12, 4, 24
_INPUT_WIDTH = _PATH_WIDTH + _WORD_WIDTH + NUM_DENSE_FEATURES + 1
# Words get a lower rate so stock phrases don't outweigh the markup. Paths get a higher one because each name is rare.
_LEARNING_RATE_SCALES = {"words": 0.2, "paths": 2}
_DIRECTIONS = np.arange(2)[:, None]


def init_weights(seed: int) -> Weights:
    """Initialise the weights. Embeddings start at zero, so tags, names and words unseen in training have no effect."""
    rng = np.random.default_rng(seed)
    weights = {
        "paths": np.zeros((_PATH_WIDTH, PATH_BUCKETS)),
        "words": np.zeros((_WORD_WIDTH, WORD_BUCKETS)),
        "input": rng.normal(0, _INPUT_WIDTH**-0.5, (2, _INPUT_WIDTH, 4 * _STATE)),
        "recurrent": rng.normal(0, _STATE**-0.5 / 2, (2, _STATE, 4 * _STATE)),
        "output": rng.normal(0, _STATE**-0.5, (2, _STATE, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class Pass:
    """A forward pass over a batch of pages. Arrays with a leading axis of size 2 are per direction, in step order."""

    pages: Sequences
    order: np.ndarray
    steps: list[slice]
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    scores: np.ndarray

    @classmethod
    def run(cls, weights: Weights, pages: Sequences) -> "Pass":
        """Run the forward pass. ``scores`` holds the log odds that each block is main text."""
        order, steps = _pack_sequences(pages.lengths)
        path_embeddings = np.tanh(_sum_bag_embeddings(weights["paths"], pages.paths))
        word_embeddings = _sum_bag_embeddings(weights["words"], pages.words) / (
            pages.words.sizes[:, None] + 2
        )
        inputs = np.column_stack(
            [
                path_embeddings,
                word_embeddings,
                pages.measures,
                np.ones(len(path_embeddings)),
            ]
        ).astype(path_embeddings.dtype)

        gates = inputs[order] @ weights["input"]
        cells, states = np.zeros((2, 2, len(inputs), _STATE), gates.dtype)
        cell = state = np.zeros_like(cells[:, steps[0]])
        for step in steps:
            batch_size = step.stop - step.start
            step_gates = gates[:, step] = _sigmoid(
                gates[:, step] + state[:, :batch_size] @ weights["recurrent"]
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
            cell = cells[:, step] = forget_gate * cell[:, :batch_size] + input_gate * (
                2 * candidate - 1
            )
            state = states[:, step] = output_gate * np.tanh(cell)
        scores = np.bincount(order.ravel(), (states @ weights["output"]).ravel())
        return cls(pages, order, steps, inputs, gates, cells, states, scores)

    def gradients(self, weights: Weights, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        grad_scores = ((_sigmoid(self.scores) - labels) / len(labels)).astype(
            self.gates.dtype
        )[self.order][..., None]
        grad_states = grad_scores @ weights["output"].mT
        grad_cells = np.zeros_like(self.cells)
        grad_gates = self.gates * (1 - self.gates)
        prev_states = np.zeros_like(self.states)
        for prev_step, step in reversed(list(pairwise([None, *self.steps]))):
            prev_slice = prev_step and slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self.gates[:, step]
            )
            cell_tanh = np.tanh(self.cells[:, step])
            prev_cell = self.cells[:, prev_slice] if prev_slice else 0
            grad_cell = grad_cells[:, step] + grad_states[:, step] * output_gate * (
                1 - cell_tanh**2
            )
            grad_activations = (
                grad_cell * (2 * candidate - 1),
                grad_cell * prev_cell,
                grad_states[:, step] * cell_tanh,
                2 * grad_cell * input_gate,
            )
            grad_gates[:, step] *= np.concatenate(grad_activations, axis=-1)
            if prev_slice:
                grad_cells[:, prev_slice] = grad_cell * forget_gate
                grad_states[:, prev_slice] += (
                    grad_gates[:, step] @ weights["recurrent"].mT
                )
                prev_states[:, step] = self.states[:, prev_slice]

        grad_inputs = (grad_gates @ weights["input"].mT)[
            _DIRECTIONS, np.argsort(self.order)
        ].sum(axis=0)
        grad_paths = grad_inputs[:, :_PATH_WIDTH] * (
            1 - self.inputs[:, :_PATH_WIDTH] ** 2
        )
        grad_words = grad_inputs[:, _PATH_WIDTH : _PATH_WIDTH + _WORD_WIDTH] / (
            self.pages.words.sizes[:, None] + 2
        )
        return {
            "paths": _compute_embedding_gradients(
                grad_paths, self.pages.paths, PATH_BUCKETS
            ),
            "words": _compute_embedding_gradients(
                grad_words, self.pages.words, WORD_BUCKETS
            ),
            "input": self.inputs[self.order].mT @ grad_gates,
            "recurrent": prev_states.mT @ grad_gates,
            "output": self.states.mT @ grad_scores,
        }


def train(
    batches: Sequence[tuple[Sequences, np.ndarray]],
    epochs: int,
    seed: int,
    learning_rate: float = 0.02,
) -> Weights:
    """Train the network on labelled batches with Adam, decaying the learning rate linearly to zero."""
    weights = init_weights(seed)
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    rng = np.random.default_rng(seed)
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, 1):
        pages, labels = batches[batch_index]
        step_size = (
            learning_rate
            * (1 - step / (len(batch_order) + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in (
            Pass.run(weights, pages).gradients(weights, labels).items()
        ):
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights[name] -= (
                step_size
                * _LEARNING_RATE_SCALES.get(name, 1)
                * first_moment
                / (np.sqrt(second_moment) + 1e-5)
            )
    return weights


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed block order for each direction and the slice of that order for each time step."""
    page_ids = lengths_to_segment_ids(lengths)
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(len(page_ids)) - offsets[page_ids]
    forward = np.lexsort((page_ids, -lengths[page_ids], positions))
    backward = (offsets[page_ids + 1] - 1 - positions)[forward]
    return np.stack([forward, backward]), [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(np.bincount(positions)).tolist())
    ]


def _sum_bag_embeddings(embeddings: np.ndarray, bags: FeatureBags) -> np.ndarray:
    """Sum the embeddings in each bag. Bags must be non-empty."""
    return np.add.reduceat(
        embeddings.take(bags.buckets, axis=1),
        lengths_to_offsets(bags.sizes)[:-1],
        axis=1,
    ).T


def _compute_embedding_gradients(
    grad_sums: np.ndarray, bags: FeatureBags, num_buckets: int
) -> np.ndarray:
    rows = [
        np.bincount(bags.buckets, np.repeat(column, bags.sizes), num_buckets)
        for column in grad_sums.T
    ]
    return np.array(rows, np.float32)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + _STATE] for start in range(0, 4 * _STATE, _STATE)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
