"""An inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

from dataclasses import dataclass, replace

import numpy as np

from adtrail.llm.cell_search import CellAssignments
from adtrail.llm.vectors import normalize_rows

_LLOYD_STEPS = 12
_CALIBRATION_PAIRS = 20_000


@dataclass(frozen=True)
class MultiIndex:
    """Two equal-sized codebooks and a probe margin: the extra squared distance allowed beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, threshold: float, recall: float
    ) -> "MultiIndex":
        """Run k-means on each half of the unit vectors and calibrate the margin to reach ``recall`` at ``threshold``.

        Real matches are too rare in a sample, so calibration uses synthetic pairs: a vector and a copy rotated along
        the difference of two others until their cosine similarity equals the threshold. More similar pairs have higher
        recall.
        """
        rng = np.random.default_rng(0)
        index = cls(
            tuple(
                _k_means(half, num_codewords, rng)
                for half in np.array_split(sample, 2, axis=1)
            ),
            0.0,
        )
        queries, starts, ends = (
            sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(3)
        )
        tangents = ends - starts + 1e-6 * rng.normal(size=queries.shape)
        tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
        neighbours = threshold * queries + np.sqrt(1 - threshold**2) * normalize_rows(
            tangents
        )
        return replace(
            index,
            margin=float(
                np.quantile(index._margins_needed(queries, neighbours), recall)
            )
            + 1e-12,
        )

    @property
    def codewords(self) -> int:
        return len(self.codebooks[0])

    def visit(self, unit_vectors: np.ndarray) -> CellAssignments:
        """Return each vector's cells within the margin, nearest first, using the multi-sequence algorithm.

        Sorting both halves' codewords by distance sorts each row of the grid. The frontier holds the next cell of every
        row, so its minimum is the next cell overall. Each step is vectorised across all input vectors.
        """
        distances = self._distances(unit_vectors)
        first_order, second_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists + second_dists[:, :1]
        next_columns = np.zeros(first_dists.shape, np.int64)
        max_dists = frontier[:, 0] + self.margin
        active = np.arange(len(unit_vectors))
        visited = []
        while len(active):
            rows = frontier[active].argmin(axis=1)
            within_margin = frontier[active, rows] <= max_dists[active]
            active = active[within_margin]
            rows = rows[within_margin]
            columns = next_columns[active, rows]
            visited.append(
                (
                    active,
                    first_order[active, rows] * self.codewords
                    + second_order[active, columns],
                )
            )
            next_columns[active, rows] += 1
            frontier[active, rows] = (
                first_dists[active, rows] + second_dists[active, columns + 1]
            )
        return CellAssignments(visited[0][1], *map(np.concatenate, zip(*visited)))

    def _distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.array_split(unit_vectors, 2, axis=1)
        return [
            _relative_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks)
        ]

    def _margins_needed(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return the minimum margin each query needs to probe its paired neighbour's cell."""
        rows = np.arange(len(queries))
        halves = zip(self._distances(queries), self._distances(neighbours))
        return sum(
            dists[rows, neighbour_dists.argmin(axis=1)] - dists.min(axis=1)
            for dists, neighbour_dists in halves
        )


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_LLOYD_STEPS):
        labels = _relative_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
