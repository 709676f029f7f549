"""Compute sums of distances to many weighted source points in near-linear time.

The distance to a sufficiently distant point varies smoothly across a box. The box's points can then
be replaced by a small grid of weighted proxy points at its Chebyshev nodes, and sums can be
computed on such a grid and interpolated (Fong and Darve, "The black-box fast multipole method",
2009). Every point contributes; the error falls by a factor of about six with each additional node
per axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander

from strayfinder.kernels.arrays import iter_distance_blocks, iter_row_blocks
from strayfinder.kernels.tiles import BoundingBox, TileTree

# Grid nodes per axis, and the resulting bound on a sum's relative error. The typical error is 1e-13.
_CHEBYSHEV_ORDER = 12
MAX_ERROR = 1e-10

# A box with at most this many points is not split.
_LEAF_SIZE = 450

# Up to this many pairs, direct summation is faster than building grids.
_MAX_DIRECT_PAIRS = 16_000_000

# Points whose distance to a box is at most this fraction of its size are in its near field.
_NEAR_FIELD_MARGIN = 0.02

_CHEBYSHEV_NODES = chebpts1(_CHEBYSHEV_ORDER)
_INVERSE_VANDERMONDE = np.linalg.inv(chebvander(_CHEBYSHEV_NODES, _CHEBYSHEV_ORDER - 1))


class ChebyshevGrid:
    """The Chebyshev nodes of a box. Weighted points are arrays with the rows x, y and weight."""

    def __init__(self, box: BoundingBox) -> None:
        self._low = np.array(box.low)
        self._span = np.subtract(box.high, box.low)
        xs, ys = self._low[:, None] + self._span[:, None] * (_CHEBYSHEV_NODES + 1) / 2
        self.nodes = np.stack(
            [np.repeat(xs, _CHEBYSHEV_ORDER), np.tile(ys, _CHEBYSHEV_ORDER)]
        )

    def condense(self, sources: np.ndarray) -> np.ndarray:
        """Approximate the box's weighted points by weighted proxy points at the grid nodes."""
        weights = np.zeros((_CHEBYSHEV_ORDER, _CHEBYSHEV_ORDER))
        for rows in iter_row_blocks(sources.shape[1], _CHEBYSHEV_ORDER):
            basis_x, basis_y = self._basis(sources[:2, rows])
            weights += (basis_x.T * sources[2, rows]) @ basis_y
        return np.vstack([self.nodes, weights.ravel()])

    def interpolate(self, values: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Interpolate values from the grid nodes to points in the box."""
        interpolated = np.empty(points.shape[1])
        for rows in iter_row_blocks(len(interpolated), _CHEBYSHEV_ORDER):
            basis_x, basis_y = self._basis(points[:, rows])
            interpolated[rows] = (
                (basis_x @ values.reshape(_CHEBYSHEV_ORDER, _CHEBYSHEV_ORDER)) * basis_y
            ).sum(axis=1)
        return interpolated

    def _basis(self, points: np.ndarray) -> np.ndarray:
        span = np.where(self._span > 0, self._span, 1.0)
        normalized = 2 * (points - self._low[:, None]) / span[:, None] - 1
        return chebvander(normalized, _CHEBYSHEV_ORDER - 1) @ _INVERSE_VANDERMONDE


class SourceNode:
    """A tree node of weighted source points, with lazily computed children and proxy points.

    Splitting reorders the input array in place, and the children hold views of it. Each point is
    therefore stored once, regardless of tree depth.
    """

    def __init__(self, sources: np.ndarray) -> None:
        self.box = BoundingBox.around(sources[:2])
        self._weighted = sources
        self._halves: list[SourceNode] | None = None
        self._stand_ins = sources if sources.shape[1] <= _CHEBYSHEV_ORDER**2 else None

    def halves(self) -> list[SourceNode]:
        """Return the two child nodes, or an empty list for a leaf."""
        if self._halves is None:
            self._halves = []
            if masks := _split_masks(self._weighted, self.box):
                for values in self._weighted:
                    values[:] = np.concatenate(
                        [values.compress(mask) for mask in masks]
                    )
                self._halves += map(
                    SourceNode, np.hsplit(self._weighted, [np.count_nonzero(masks[0])])
                )
        return self._halves

    def seen_from(self, target: BoundingBox) -> list[np.ndarray]:
        """Return a reduced set of sources that reproduces this node's distance sums in ``target``."""
        sources, stack = [], [self]
        while stack:
            node = stack.pop()
            if _is_well_separated(node.box, target):
                sources.append(node._condensed())
            elif node.halves():
                stack += node.halves()
            else:
                sources.append(node._weighted)
        return sources

    def _condensed(self) -> np.ndarray:
        if self._stand_ins is None:
            self._stand_ins = ChebyshevGrid(self.box).condense(self._weighted)
        return self._stand_ins


def direct_sums(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Compute each target's weighted sum of distances by direct summation."""
    sums = np.empty(targets.shape[1])
    weights = np.ascontiguousarray(sources[2])
    for rows, sq_distances in iter_distance_blocks(targets, sources[:2]):
        sums[rows] = np.sqrt(sq_distances, out=sq_distances) @ weights
    return sums


def distance_sums(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Approximate :func:`direct_sums` to at least ten digits without evaluating every pair."""
    if targets.shape[1] * sources.shape[1] <= _MAX_DIRECT_PAIRS:
        return direct_sums(targets, sources)
    sums = np.zeros(targets.shape[1])
    stack = [(np.arange(len(sums)), [SourceNode(sources.copy())])]
    while stack:
        rows, source_nodes = stack.pop()
        points = targets.take(rows, axis=1)
        box = BoundingBox.around(points)
        far_nodes, near_nodes = _split_far_near(source_nodes, box)
        if far_nodes and len(rows) > _CHEBYSHEV_ORDER**2:
            grid = ChebyshevGrid(box)
            grid_sums = _matmul_distance_sums(
                grid.nodes, box, _collect_sources(far_nodes, box)
            )
            sums[rows] += grid.interpolate(grid_sums, points)
        else:
            near_nodes += far_nodes
        if near_nodes and (masks := _split_masks(points, box)):
            stack += [(rows[mask], near_nodes) for mask in masks]
        elif near_nodes:
            sums[rows] += _matmul_distance_sums(
                points, box, _collect_sources(near_nodes, box)
            )
    return sums


def iter_tile_summaries(
    tree: TileTree, tile: int, sources: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(node, proxy points)`` pairs that summarize this tile for targets under each node.

    The nodes cover every other tile of the group exactly once. Distant nodes use the grid of a box
    that many tiles share, so that Spark can sum those tiles' weights.
    """
    path = tree.path(tile)
    near_nodes = path[:1]
    for box in map(tree.box, path):
        stack, near_nodes, far_nodes = near_nodes, [], []
        while stack:
            node = stack.pop()
            if _is_well_separated(box, tree.box(node)):
                far_nodes.append(node)
            elif tree.children(node) and tree.box(node).size >= box.size:
                stack += tree.children(node)
            else:
                near_nodes.append(node)
        if far_nodes:
            proxy_points = ChebyshevGrid(box).condense(sources)
            yield from ((node, proxy_points) for node in far_nodes)
    source_nodes = [SourceNode(sources.copy())]
    yield from (
        (node, _collect_sources(source_nodes, tree.box(node)))
        for node in near_nodes
        if node != path[-1]
    )


def _matmul_distance_sums(
    targets: np.ndarray, box: BoundingBox, sources: np.ndarray
) -> np.ndarray:
    """Compute :func:`direct_sums` for targets in a box, twice as fast by using a matrix product.

    The product loses precision on tiny distances, so sources in or near the box are summed directly.
    """
    is_near = box.distances(sources[:2]) <= _NEAR_FIELD_MARGIN * box.size
    sums = direct_sums(targets, sources[:, is_near])
    far_sources = sources.compress(~is_near, axis=1)
    a = targets - targets[:, :1]
    b = far_sources[:2] - targets[:, :1]
    left = np.column_stack([-2 * a.T, (a * a).sum(axis=0), np.ones(len(sums))])
    right = np.vstack([b, np.ones(b.shape[1]), (b * b).sum(axis=0)])
    for rows in iter_row_blocks(len(left), right.shape[1]):
        sq_distances = left[rows] @ right
        sums[rows] += np.sqrt(sq_distances, out=sq_distances) @ far_sources[2]
    return sums


def _is_well_separated(box: BoundingBox, other: BoundingBox) -> bool:
    """Return whether the grid of ``box`` is accurate for distances to any point in ``other``."""
    return box.gap(other) > box.size


def _split_masks(points: np.ndarray, box: BoundingBox) -> list[np.ndarray]:
    """Return masks of the points in each half of the box, or an empty list for a leaf."""
    if points.shape[1] <= _LEAF_SIZE or not box.middle_cut():
        return []
    axis, midpoint = box.middle_cut()
    is_lower = points[axis] < midpoint
    return [is_lower, ~is_lower]


def _split_far_near(
    source_nodes: list[SourceNode], box: BoundingBox
) -> tuple[list[SourceNode], list[SourceNode]]:
    """Return the far and near nodes for a target box, subdividing near ones to about its size."""
    far_nodes = []
    near_nodes = []
    stack = list(source_nodes)
    while stack:
        node = stack.pop()
        if _is_well_separated(box, node.box):
            far_nodes.append(node)
        elif node.box.size > box.size and node.halves():
            stack += node.halves()
        else:
            near_nodes.append(node)
    return far_nodes, near_nodes


def _collect_sources(source_nodes: list[SourceNode], box: BoundingBox) -> np.ndarray:
    return np.concatenate(
        [sources for node in source_nodes for sources in node.seen_from(box)], axis=1
    )
