"""2-D histograms for plotting, with an output size bounded by the grid rather than the input."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from strayfinder.functions.numeric import grid_bin
from strayfinder.model import SCALED_AXES
from strayfinder.sources.tables import create_local_df

# Regions are labelled on the driver from at most MAX_REGION_BINS ** 2 cell counts.
MAX_REGION_BINS = 1000

_CELL_COLUMNS = ["x_bin", "y_bin"]


def with_grid_cell(scaled: DataFrame, bins: int) -> DataFrame:
    """Add ``x_bin`` and ``y_bin`` on a grid of ``bins`` by ``bins`` cells over the unit square."""
    return scaled.withColumns(
        {name: grid_bin(axis, bins) for name, axis in zip(_CELL_COLUMNS, SCALED_AXES)}
    )


def point_density_grid(
    scaled: DataFrame, bins: int = 100, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the point count ``n`` for each non-empty cell, grouped by ``keys``."""
    return (
        with_grid_cell(scaled, bins)
        .groupBy(*keys, *_CELL_COLUMNS)
        .agg(count("*").alias("n"))
    )


def cluster_density_grid(
    assigned: DataFrame, bins: int = 20, keys: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`point_density_grid`, but also grouped by ``cluster_no`` for colouring."""
    return point_density_grid(assigned, bins, [*keys, "cluster_no"])


def dense_regions(scaled: DataFrame, bins: int = 100, min_points: int = 2) -> DataFrame:
    """Add the ``region_no`` and ``region_size`` of each point's region, or nulls if it has none.

    A cell is dense if its count is at least ``min_points`` and at least the mean over all cells.
    Adjacent dense cells form a region, numbered by its minimum ``x_bin * bins + y_bin``.
    """
    if not 1 <= bins <= MAX_REGION_BINS:
        raise ValueError(f"bins must be from 1 to {MAX_REGION_BINS}, not {bins}")
    counts = {(i, j): n for i, j, n in point_density_grid(scaled, bins).collect()}
    total = sum(counts.values())
    dense_cells = {
        cell for cell, n in counts.items() if n >= min_points and n * bins**2 >= total
    }
    root_by_cell = _label_connected_cells(dense_cells)
    region_sizes: Counter = Counter()
    for cell, root in root_by_cell.items():
        region_sizes[root] += counts[cell]
    rows = [
        (*cell, i * bins + j, region_sizes[i, j])
        for cell, (i, j) in root_by_cell.items()
    ]
    schema = "x_bin int, y_bin int, region_no int, region_size bigint"
    regions = create_local_df(scaled.sparkSession, rows, schema)
    return (
        with_grid_cell(scaled, bins)
        .join(broadcast(regions), _CELL_COLUMNS, "left")
        .drop(*_CELL_COLUMNS)
    )


def _label_connected_cells(
    cells: set[tuple[int, int]],
) -> dict[tuple[int, int], tuple[int, int]]:
    """Map each cell to the minimum cell in its connected component, using 8-connectivity."""
    root_by_cell = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            i, j = cell = stack.pop()
            if cell in cells and cell not in root_by_cell:
                root_by_cell[cell] = root
                stack += product((i - 1, i, i + 1), (j - 1, j, j + 1))
    return root_by_cell
