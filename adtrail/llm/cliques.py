"""Detect large cliques of near-duplicate vectors so that their members can be linked without pairwise comparison.

Angular distance satisfies the triangle inequality. All vectors within half the threshold angle of a centre therefore
match each other, and a vector more than 1.5 times that angle from the centre matches none of them. Sampling is only
used to choose the centres; both bounds hold for any centre.
"""

import math
from dataclasses import dataclass

import numpy as np

from adtrail.llm.vectors import normalize_rows

NO_CLIQUE = -1

# Minimum number of sampled vectors per clique, and roughly how many of them are tried as seeds.
_SEEDS = 8
_SEEDS_PER_BATCH = 128
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit ``centres`` with cosine thresholds for membership (``inside``) and for candidate matches (``reach``)."""

    centres: np.ndarray
    inside: float
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, threshold: float, min_fraction: float
    ) -> "Cliques":
        """Find cliques that each contain at least ``min_fraction`` of a randomly ordered sample of unit vectors."""
        angle = math.acos(threshold)
        min_size = max(_SEEDS, math.ceil(min_fraction * len(sample)))
        member_cosine = math.cos(angle / 2) + _ROUNDING_TOLERANCE
        candidate_cosine = math.cos(min(1.5 * angle, math.pi)) - _ROUNDING_TOLERANCE
        centres = np.zeros((0, sample.shape[1]))
        unvisited = np.ones(len(sample), bool)
        seeds = sample[: _SEEDS * len(sample) // min_size]
        for start in range(0, len(seeds), _SEEDS_PER_BATCH):
            for is_neighbour in (
                seeds[start : start + _SEEDS_PER_BATCH] @ sample.T >= threshold
            ):
                if len(neighbours := sample[is_neighbour & unvisited]) >= min_size:
                    unvisited &= ~is_neighbour
                    centre = normalize_rows(neighbours.sum(axis=0, keepdims=True))
                    if (neighbours @ centre.T >= member_cosine).sum() >= min_size:
                        centres = np.vstack([centres, centre])
        return cls(centres, member_cosine, candidate_cosine)

    def assign(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the highest ID among the cliques containing each vector, or ``NO_CLIQUE``."""
        clique_ids = np.where(
            unit_vectors @ self.centres.T >= self.inside,
            np.arange(len(self.centres)),
            NO_CLIQUE,
        )
        return clique_ids.max(axis=1, initial=NO_CLIQUE)

    def in_reach(
        self, unit_vectors: np.ndarray, clique_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, clique) pairs that may yield matches, for clique IDs above the row's entry in ``clique_ids``."""
        return np.nonzero(
            (unit_vectors @ self.centres.T >= self.reach)
            & (np.arange(len(self.centres)) > clique_ids[:, None])
        )
