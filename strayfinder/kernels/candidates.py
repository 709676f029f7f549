"""Find the nearest-center candidates for each cell of a grid that covers the plane."""

from __future__ import annotations

import math
from itertools import product

import numpy as np

# Bin edges snap to this many equal steps, so that a lookup table can map a value to its bin.
N_STEPS = 1024

_UNBOUNDED_EDGE = 1e150

# A block of cells that needs more comparisons than this is first split into quadrants.
_MAX_BLOCK_ENTRIES = 200_000


class AxisBins:
    """Bins along one axis, with up to ``n_lines`` splits at quantiles of the centers' ``values``.

    The steps cover most of the values, even when these are tightly clustered. The step size is a
    power of two, so ``floor(value / step) - first_step`` has no rounding error.
    """

    def __init__(self, values: np.ndarray, n_lines: int) -> None:
        low, high = np.quantile(values, [0.05, 0.95], method="nearest").tolist()
        span = max(high - low, 1e-9 * max(1.0, abs(high)))
        self.step = 2.0 ** math.ceil(math.log2(span / N_STEPS))
        self.first_step = math.floor((low + high) / 2 / self.step) - N_STEPS // 2
        quantile_steps = (
            np.quantile(values, np.linspace(0, 1, n_lines)) / self.step
            - self.first_step
        )
        splits = np.unique(np.rint(quantile_steps).clip(1, N_STEPS))
        self.count = len(splits) + 1
        self.edges = np.r_[
            -_UNBOUNDED_EDGE, (splits + self.first_step) * self.step, _UNBOUNDED_EDGE
        ]
        self.strip_of_step = np.searchsorted(
            splits, np.arange(N_STEPS + 1), side="right"
        )


def find_cell_candidates(
    centers: np.ndarray, x_bins: AxisBins, y_bins: AxisBins, rank: int
) -> list[np.ndarray]:
    """Return the centers that can be among the ``rank`` nearest in each cell, y varying fastest.

    A center is pruned only if ``rank`` others are closer by a margin everywhere in the cell, so
    searching the candidates gives the same result as searching all centers.
    """
    tolerance = (max(x_bins.step, y_bins.step) / N_STEPS) ** 2

    def compute_candidate_mask(
        center_subset: np.ndarray, x_edges: np.ndarray, y_edges: np.ndarray
    ) -> np.ndarray:
        margins = _min_rival_margin(center_subset[:, 0], x_edges)[
            :, None
        ] + _min_rival_margin(center_subset[:, 1], y_edges)
        return (margins > tolerance).sum(axis=-1) < rank

    is_candidate = np.zeros((x_bins.count, y_bins.count, len(centers)), dtype=bool)
    stack = [
        (np.arange(x_bins.count), np.arange(y_bins.count), np.arange(len(centers)))
    ]
    while stack:
        i, j, candidates = stack.pop()
        x_edges, y_edges = (
            x_bins.edges[i[0] : i[-1] + 2],
            y_bins.edges[j[0] : j[-1] + 2],
        )
        candidates = candidates[
            compute_candidate_mask(
                centers[candidates], x_edges[[0, -1]], y_edges[[0, -1]]
            )[0, 0]
        ]
        if (len(i) * len(j) - 1) * len(candidates) ** 2 <= _MAX_BLOCK_ENTRIES:
            is_candidate[np.ix_(i, j, candidates)] = compute_candidate_mask(
                centers[candidates], x_edges, y_edges
            )
        else:
            quadrants = product(np.array_split(i, 2), np.array_split(j, 2))
            stack += [
                (*quadrant, candidates)
                for quadrant in quadrants
                if all(map(len, quadrant))
            ]
    # At extreme coordinates, rounding makes all centers equidistant, and ties go to the first one.
    is_candidate[[0, -1], :, 0] = is_candidate[:, [0, -1], 0] = True
    return [cell.nonzero()[0] for cell in is_candidate.reshape(-1, len(centers))]


def _min_rival_margin(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the minimum of one center's squared offset minus another's, per bin and center pair.

    The difference of two squared offsets is linear, so its minimum is at one of the bin's edges.
    """
    center, other = values[:, None], values[None, :]
    margins = (other - center) * (
        (edges[:, None, None] - other) + (edges[:, None, None] - center)
    )
    return np.minimum(margins[:-1], margins[1:])
