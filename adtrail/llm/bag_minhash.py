"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability equals the weighted Jaccard similarity.

Weights are integers. Each element has a rate-1 Poisson process per unit weight step, seeded by the element, and each
point of a process is assigned to a random slot. A slot's value is its earliest point over the steps covered by the
bag's weights. To avoid enumerating every step, the intervals (0, 1], (1, 2], (2, 4], ... each start as one process,
which is split in half only while its first point is within the time limit and its lower bound is below the weight.
"""

import math

import numpy as np

from adtrail.llm.arrays import row_indices, row_sums, splitmix64
from adtrail.llm.shingles import Bags

_POINTS_PER_BATCH = 2**15


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` arrival times per bag. Empty bags get infinity in every slot."""
    total_weights = row_sums(bags.weights, bags.counts)
    signatures = np.full((len(total_weights), num_slots), np.inf)
    # This many points per slot fills every slot for about 7 in 8 bags. The rest are retried with twice as many.
    pending = np.flatnonzero(total_weights)
    points_per_slot = math.log(num_slots) + 2
    while len(pending):
        time_limits = num_slots * points_per_slot / total_weights[pending]
        signatures[pending] = _earliest_points(
            *_single_steps(bags.take(pending), time_limits), time_limits, num_slots
        )
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        points_per_slot = 2 * points_per_slot
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band."""
    # Cast to float32 to mask last-bit differences in logarithm results across CPUs.
    bits = signatures.astype(np.float32).view(np.uint32) + (
        np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
    )
    return (
        splitmix64(bits)
        .reshape(len(signatures), num_bands, signatures.shape[1] // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _single_steps(bags: Bags, time_limits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the bag index, first point and RNG state of each covered step with a point within its bag's time limit."""
    bag_ids, results = row_indices(bags.counts), []
    remaining = np.arange(len(bag_ids))
    interval_start = 0
    while len(remaining):
        width = interval_width = max(interval_start, 1)
        indices = remaining
        lower_bounds = np.full(len(remaining), interval_start)
        states = splitmix64(bags.elements[remaining] ^ splitmix64(lower_bounds[:1]))
        times = _exponential_delays(states) / width
        while True:
            active = np.flatnonzero(
                (times <= time_limits[bag_ids[indices]])
                & (lower_bounds < bags.weights[indices])
            )
            indices = indices[active]
            lower_bounds = lower_bounds[active]
            states = states[active]
            times = times[active]
            if width == 1:
                break
            # A random half inherits the point. The other half has no points yet, so its process restarts at this time.
            width //= 2
            inherited_states = splitmix64(states)
            new_states = splitmix64(~states)
            shift = (inherited_states & np.uint64(1)).astype(np.int64) * width
            indices = np.tile(indices, 2)
            lower_bounds = np.concatenate(
                [lower_bounds + shift, lower_bounds + width - shift]
            )
            states = np.append(inherited_states, new_states)
            times = np.append(times, times + _exponential_delays(new_states) / width)
        results.append((bag_ids[indices], times, states))
        interval_start += interval_width
        remaining = remaining[bags.weights[remaining] > interval_start]
    return tuple(map(np.concatenate, zip(*results)))


def _earliest_points(
    bag_ids: np.ndarray,
    times: np.ndarray,
    states: np.ndarray,
    time_limits: np.ndarray,
    num_slots: int,
) -> np.ndarray:
    min_times = np.full(len(time_limits) * num_slots, np.inf)
    num_drawn = 0
    while len(bag_ids):
        count = min(max(_POINTS_PER_BATCH // len(bag_ids), 1), num_slots)
        random_bits = splitmix64(
            states
            + np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)[:, None]
        )
        points = np.cumsum(np.vstack([times, _exponential_delays(random_bits)]), axis=0)
        in_range = points <= time_limits[bag_ids]
        flat_indices = bag_ids * num_slots + (
            (random_bits & np.uint64(2**24 - 1)).astype(np.int64) * num_slots >> 24
        )
        np.minimum.at(
            min_times, flat_indices[in_range[:-1]], points[:-1][in_range[:-1]]
        )
        bag_ids = bag_ids[in_range[-1]]
        times = points[-1, in_range[-1]]
        states = states[in_range[-1]]
        num_drawn = num_drawn + count
    return min_times.reshape(-1, num_slots)


def _exponential_delays(random_bits: np.ndarray) -> np.ndarray:
    """Generate exponentially distributed delays from the upper 40 bits. The lower 24 bits select the slot."""
    return -np.log(((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40)
