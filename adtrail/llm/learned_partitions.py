"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-nearest-neighbour graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict the partitions of a point's neighbours, which generalises to unseen vectors.
"""

from dataclasses import dataclass, replace

import numpy as np

GRAPH_NEIGHBOURS = 10
HIDDEN_UNITS = 128

_TRAINING_STEPS = 600
_TRAINING_BATCH = 256
_LEARNING_RATE = 0.01
_SMOOTHING_STEPS, _SWAP_PASSES = 12, 8
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores every partition for a unit vector.

    ``least_sizes`` holds the number of sample vectors assigned to each partition.
    """

    centre: np.ndarray
    spread: float
    hidden: np.ndarray
    output: np.ndarray
    least_sizes: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Router":
        """Learn ``2 ** depth`` partitions from a sample of unit vectors."""
        mean = sample.mean(axis=0)
        std = float((sample - mean).std()) or 1.0
        neighbours = build_neighbour_graph(sample)
        labels = balanced_partition(sample, neighbours, depth)[neighbours]
        inputs = ((sample - mean) / std).astype(np.float32)
        router = cls(mean, std, *_train(inputs, labels, 2**depth))
        return replace(
            router,
            least_sizes=np.bincount(
                router.scores(sample).argmax(axis=1), minlength=2**depth
            ),
        )

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the partition logits (unnormalised log probabilities) for each vector."""
        return (
            _activations(
                _with_bias((unit_vectors - self.centre) / self.spread), self.hidden
            )
            @ self.output
        )


def build_neighbour_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, including itself unless it has many duplicates."""
    k, unit_vectors = min(GRAPH_NEIGHBOURS + 1, len(unit_vectors)), unit_vectors.astype(
        np.float32
    )
    batches = np.array_split(unit_vectors, -(-len(unit_vectors) // _ROWS_PER_BATCH))
    return np.vstack(
        [
            np.argpartition(batch @ unit_vectors.T, -k, axis=1)[:, -k:].copy()
            for batch in batches
        ]
    )


def balanced_partition(
    unit_vectors: np.ndarray, neighbours: np.ndarray, depth: int
) -> np.ndarray:
    """Return each node's partition id after ``depth`` levels of recursive bisection. Sizes differ by at most one."""
    src, dst = (
        np.repeat(np.arange(len(unit_vectors)), neighbours.shape[1]),
        neighbours.ravel(),
    )
    src, dst = np.append(src, dst), np.append(dst, src)
    labels = np.zeros(len(unit_vectors), np.int64)
    for _ in range(depth):
        is_internal = (labels[src] == labels[dst]) & (src != dst)
        src, dst, next_labels = src[is_internal], dst[is_internal], 2 * labels
        for label in np.unique(labels):
            nodes, edge_mask = np.flatnonzero(labels == label), labels[src] == label
            next_labels[nodes] += _bisect(
                unit_vectors[nodes],
                *(
                    np.searchsorted(nodes, endpoints[edge_mask])
                    for endpoints in (src, dst)
                )
            )
        labels = next_labels
    return labels


def _bisect(points: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Split at the median of the graph-smoothed first principal component, then swap nodes to reduce the edge cut."""
    num_nodes = len(points)
    centred = points - points.mean(axis=0)
    projection = np.random.default_rng(0).normal(size=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    degrees = np.bincount(src, minlength=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        projection = (projection + np.bincount(src, projection[dst], num_nodes)) / (
            1 + degrees
        )
    sides = np.argsort(np.argsort(projection)) >= num_nodes // 2

    max_swaps = max(1, num_nodes // 16)
    for _ in range(_SWAP_PASSES):
        is_cut = sides[src] != sides[dst]
        gains = 2 * np.bincount(src, is_cut, num_nodes) - degrees
        by_gain = np.argsort(-gains)
        pairs = np.array(
            [
                by_gain[sides[by_gain] == side][: min(max_swaps, num_nodes // 2)]
                for side in (False, True)
            ]
        )
        swapped = sides.copy()
        swapped[pairs[:, gains[pairs].sum(axis=0) > 0]] ^= True
        if (swapped[src] != swapped[dst]).sum() < is_cut.sum():
            sides = swapped
        else:
            max_swaps = max(1, max_swaps // 2)
    return sides


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1), values.dtype)])


def _activations(inputs: np.ndarray, w_hidden: np.ndarray) -> np.ndarray:
    return _with_bias(np.maximum(inputs @ w_hidden, 0))


def _train(
    inputs: np.ndarray, labels: np.ndarray, num_classes: int
) -> list[np.ndarray]:
    """Train the weights with Adam, minimising cross-entropy against each input's label distribution."""
    rng = np.random.default_rng(0)
    inputs = _with_bias(inputs)
    shapes = (inputs.shape[1], HIDDEN_UNITS), (HIDDEN_UNITS + 1, num_classes)
    w_hidden, w_output = layers = [
        rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for shape in shapes
    ]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    for step in range(_TRAINING_STEPS):
        batch_rows = rng.integers(len(inputs), size=_TRAINING_BATCH)
        activations = _activations(inputs[batch_rows], w_hidden)
        logits = activations @ w_output
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(len(batch_rows))[:, None], labels[batch_rows]),
            1 / labels.shape[1],
        )
        gradients = (
            inputs[batch_rows].T @ (errors @ w_output.T * (activations > 0))[:, :-1],
            activations.T @ errors,
        )
        for layer, gradient, (mean, mean_sq) in zip(layers, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            layer -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (mean / (np.sqrt(mean_sq) + 1e-8) + 0.1 * layer)
            )
    return layers
