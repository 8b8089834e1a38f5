"""SetSketch (Ertl, 2021): small registers that are mergeable like HyperLogLog and locality-sensitive like MinHash.

Every element draws an exponential value for each register. A register stores the truncated logarithm of the minimum
value drawn for it by any element of the set. The sketch of a union is therefore the register-wise maximum, and with a
base close to 1, the probability that two sets have an equal register approximates their Jaccard index.
"""

from __future__ import annotations

import math

import numpy as np

from cohortloom.llm.arrays import splitmix64

REGISTER_TYPE = np.dtype("<u2")
# With this base and rate, 16 bits cover sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0

STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
MAX_POINTS_PER_ITERATION = 256
BISECTIONS = 16


def compute_sketches(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Compute ``n_registers`` registers per set from 64-bit element hashes and their set ids.

    Each element's values are generated in ascending order from exponential spacings and assigned to random registers.
    Sampling stops once an element's values exceed all register minima of its set, so most elements of a large set need
    only one draw. All registers of an empty set are 0.
    """
    minima = np.full((n_sets, n_registers), np.inf)
    last_point, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        count = min(max(n_drawn // 2, 1), MAX_POINTS_PER_ITERATION)
        bits = splitmix64(
            elements
            + np.arange(n_drawn + 1, n_drawn + count + 1, dtype=np.uint64)[:, None]
            * STREAM_STEP
        )
        halves = bits.view(np.uint32)
        points = -np.log((halves[:, 1::2] + 0.5) / 2**32)
        points[0] += last_point
        np.cumsum(points, axis=0, out=points)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * n_registers + halves[:, ::2] % np.uint32(n_registers)).ravel(),
            points.ravel(),
        )
        n_drawn += count
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_point = points[-1][active]
    registers = np.floor(1 - np.log(minima / (n_registers * RATE)) / math.log(BASE))
    return registers.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard index of two non-empty sets per row, given their registers and exact cardinalities.

    The counts of registers where ``left`` is greater, smaller or equal are multinomial. Their log-likelihood is concave
    in the Jaccard index, so the maximum likelihood estimate is found by bisection on the derivative.
    """
    n_greater = (left > right).sum(axis=1)
    n_smaller = (left < right).sum(axis=1)
    n_equal = left.shape[1] - n_greater - n_smaller
    left_fraction = left_size / (left_size + right_size)
    right_fraction = 1 - left_fraction
    low = np.zeros(len(left))
    high = np.minimum(left_size / right_size, right_size / left_size)
    for _ in range(BISECTIONS):
        jaccard = (low + high) / 2
        p_greater, greater_slope = _greater_register_probability(
            left_fraction - right_fraction * jaccard
        )
        p_smaller, smaller_slope = _greater_register_probability(
            right_fraction - left_fraction * jaccard
        )
        equal_term = n_equal / (1 - p_greater - p_smaller)
        slope = right_fraction * greater_slope * (equal_term - n_greater / p_greater)
        slope += left_fraction * smaller_slope * (equal_term - n_smaller / p_smaller)
        low = np.where(slope > 0, jaccard, low)
        high = np.where(slope > 0, high, jaccard)
    return (low + high) / 2


def _greater_register_probability(
    exclusive_fraction: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that a set has the greater register, and its derivative.

    ``exclusive_fraction`` is the fraction of the union that belongs only to that set.
    """
    step = (BASE - 1) / BASE
    return -np.log1p(-step * exclusive_fraction) / math.log(BASE), step / (
        (1 - step * exclusive_fraction) * math.log(BASE)
    )
