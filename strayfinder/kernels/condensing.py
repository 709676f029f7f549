"""Summarize weighted points by the means of a small number of cells."""

from __future__ import annotations

import numpy as np

# Cells whose error is within this factor of their group's maximum are split in the same iteration.
_GROUPS_PER_BATCH = 4


def compute_cell_means(
    groups: np.ndarray, weighted_points: np.ndarray, max_cells: int, power: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition each group into at most ``max_cells`` cells, splitting the highest-error ones first.

    A cell's error is its weight times its radius to the given ``power``. Returns the index of a
    point in each cell's group, and the cells' means and weights as rows x, y and weight.
    """
    _, first_indices, cell_ids = np.unique(
        groups, return_index=True, return_inverse=True
    )
    cell_groups = np.arange(len(first_indices))
    points = weighted_points[:2]
    weights = weighted_points[2]

    def average_by_cell(values: np.ndarray) -> np.ndarray:
        return (
            np.stack([np.bincount(cell_ids, row * weights) for row in values])
            / cell_weights
        )

    while True:
        cell_weights = np.bincount(cell_ids, weights)
        means = average_by_cell(points)
        offsets = points - means.take(cell_ids, axis=1)
        variances = average_by_cell(offsets * offsets)
        is_upper = np.where((variances[0] > variances[1])[cell_ids], *offsets) > 0
        upper_fraction = average_by_cell([is_upper])[0]
        can_split = (upper_fraction > 0) & (upper_fraction < 1)
        split_cells = _select_cells_to_split(
            cell_groups,
            can_split * cell_weights * variances.sum(axis=0) ** (power / 2),
            max_cells,
        )
        if not len(split_cells):
            # Adding the mean offset corrects rounding error, so identical points keep their exact coordinates.
            return first_indices[cell_groups], np.vstack(
                [means + average_by_cell(offsets), cell_weights]
            )
        id_offsets = np.zeros(len(cell_groups), dtype=int)
        id_offsets[split_cells] = (
            len(cell_groups) + np.arange(len(split_cells)) - split_cells
        )
        cell_ids += id_offsets[cell_ids] * is_upper
        cell_groups = np.concatenate([cell_groups, cell_groups[split_cells]])


def _select_cells_to_split(
    cell_groups: np.ndarray, errors: np.ndarray, max_cells: int
) -> np.ndarray:
    """Select the cells to split next, without exceeding ``max_cells`` in any group."""
    order = np.lexsort([-errors, cell_groups])
    cell_groups = cell_groups[order]
    errors = errors[order]
    group_starts = np.searchsorted(cell_groups, cell_groups)
    has_capacity = (
        np.arange(len(order)) - group_starts
        < max_cells - np.bincount(cell_groups)[cell_groups]
    )
    return order[has_capacity & (errors * _GROUPS_PER_BATCH > errors[group_starts])]
