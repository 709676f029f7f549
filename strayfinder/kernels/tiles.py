"""Partition the plane into rectangular tiles that each contain a bounded number of points."""

from __future__ import annotations

import math
from collections.abc import Container, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A tile is also split when many points lie just outside it, within this fraction of its size. This
# bounds the amount of data that neighboring tiles have to send to it.
_BOX_MARGIN = 1 / 8

# A box's group and path. The path is a leading 1 bit, then one bit per split (1 for the upper half).
TileKey = tuple[int, int]


class BoundingBox(NamedTuple):
    """An axis-aligned rectangle defined by two opposite corners."""

    low: tuple[float, float]
    high: tuple[float, float]

    @classmethod
    def around(cls, points: np.ndarray) -> BoundingBox:
        """Return the minimum bounding box of the points."""
        return cls(
            tuple(points.min(axis=1).tolist()), tuple(points.max(axis=1).tolist())
        )

    @property
    def size(self) -> float:
        """The length of the longer side."""
        return max(self.high[0] - self.low[0], self.high[1] - self.low[1])

    def gap(self, other: BoundingBox) -> float:
        """Return the minimum distance between the two boxes."""
        dx = max(self.low[0] - other.high[0], other.low[0] - self.high[0], 0.0)
        dy = max(self.low[1] - other.high[1], other.low[1] - self.high[1], 0.0)
        return math.hypot(dx, dy)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from the box to each point; 0 for points inside it."""
        return _point_box_distances(points.T, np.array(self.low), np.array(self.high))

    def middle_cut(self) -> tuple[int, float] | None:
        """Return the longer side's axis and midpoint, or None if no double lies between its ends."""
        axis = int(self.high[1] - self.low[1] > self.high[0] - self.low[0])
        midpoint = self.low[axis] / 2 + self.high[axis] / 2
        return (axis, midpoint) if self.low[axis] < midpoint < self.high[axis] else None

    def halves(self) -> tuple[BoundingBox, BoundingBox]:
        """Split the box at :meth:`middle_cut` into its lower and upper halves."""
        axis, midpoint = self.middle_cut()
        end, start = list(self.high), list(self.low)
        end[axis] = start[axis] = midpoint
        return BoundingBox(self.low, tuple(end)), BoundingBox(tuple(start), self.high)


@dataclass(frozen=True)
class TileTree:
    """One binary tree of boxes per group of points; its leaves are the tiles.

    Nodes and tiles are each numbered depth first, so a node's descendants are the nodes after it
    up to ``last[node]``, and its tiles are consecutive. ``leaves`` maps each tile to its node.
    """

    groups: np.ndarray
    roots: np.ndarray
    low: np.ndarray
    high: np.ndarray
    last: np.ndarray
    leaves: np.ndarray
    capacity: int

    @classmethod
    def build(
        cls,
        extents: Mapping[int, BoundingBox],
        overfull_keys: Container[TileKey],
        capacity: int,
    ) -> tuple[TileTree, list[TileKey]]:
        """Build the tree by splitting the boxes in ``overfull_keys``, which exceed ``capacity``.

        Returns the tree and the key of each node.
        """
        boxes: list[BoundingBox] = []
        parents: list[int] = []
        roots, node_keys = [], []
        for group in sorted(extents):
            roots.append(len(boxes))
            stack = [(extents[group], 1, len(boxes))]
            while stack:
                box, path, parent = stack.pop()
                if (group, path) in overfull_keys and box.middle_cut():
                    lower, upper = box.halves()
                    stack += [
                        (upper, 2 * path + 1, len(boxes)),
                        (lower, 2 * path, len(boxes)),
                    ]
                boxes.append(box)
                parents.append(parent)
                node_keys.append((group, path))
        last = np.arange(len(boxes))
        for node in reversed(range(len(boxes))):
            last[parents[node]] = max(last[parents[node]], last[node])
        low, high = np.array(boxes, dtype=float).reshape(-1, 2, 2).swapaxes(0, 1)
        leaves = np.flatnonzero(last == np.arange(len(boxes)))
        groups = np.array(sorted(extents))
        return (
            cls(groups, np.array(roots), low, high, last, leaves, capacity),
            node_keys,
        )

    @property
    def is_split(self) -> bool:
        """Whether any group has more than one tile."""
        return len(self.leaves) > len(self.roots)

    def box(self, node: int) -> BoundingBox:
        """Return the node's bounding box."""
        return BoundingBox(
            tuple(self.low[node].tolist()), tuple(self.high[node].tolist())
        )

    def children(self, node: int) -> list[int]:
        """Return the node's lower and upper children, or an empty list for a leaf."""
        return (
            [node + 1, int(self.last[node + 1]) + 1] if self.last[node] > node else []
        )

    def path(self, tile: int) -> list[int]:
        """Return the nodes from the root of the tile's group down to the tile's leaf."""
        leaf = self.leaves[tile]
        nodes = [int(self.roots[np.searchsorted(self.roots, leaf, side="right") - 1])]
        while nodes[-1] != leaf:
            nodes.append(
                max(child for child in self.children(nodes[-1]) if child <= leaf)
            )
        return nodes

    def tile_range(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last tile under each node."""
        return np.searchsorted(self.leaves, nodes), np.searchsorted(
            self.leaves, self.last[nodes]
        )

    def locate(self, groups: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the tile that contains each point within its group."""
        nodes = self.roots[np.searchsorted(self.groups, groups)]
        while (rows := np.flatnonzero(self.last[nodes] > nodes)).size:
            lower = nodes[rows] + 1
            upper = self.last[lower] + 1
            nodes[rows] = np.where(
                (points.T[rows] >= self.low[upper]).all(axis=1), upper, lower
            )
        return np.searchsorted(self.leaves, nodes)

    def count_below(
        self,
        leaves: np.ndarray,
        groups: np.ndarray,
        points: np.ndarray,
        depth: int,
        least: float,
    ) -> np.ndarray:
        """Count the points in or near the given leaves and their subdivisions, ``depth`` levels deep.

        Returns the rows node, path from that node, and count. A box with at most ``least`` points
        is not subdivided.
        """
        rows, nodes = self._close_leaves(groups, points)
        is_requested = np.isin(nodes, leaves)
        rows, (nodes, box_ids) = rows[is_requested], np.unique(
            nodes[is_requested], return_inverse=True
        )
        low, high, paths, level_counts = (
            self.low[nodes],
            self.high[nodes],
            np.ones_like(nodes),
            [],
        )
        while True:
            counts = np.bincount(box_ids, minlength=len(nodes))
            level_counts.append(np.stack([nodes, paths, counts])[:, counts > 0])
            longer_side = np.arange(len(nodes)), (high - low).argmax(axis=1)
            midpoints = low[longer_side] / 2 + high[longer_side] / 2
            should_split = (
                (counts > least)
                & (low[longer_side] < midpoints)
                & (midpoints < high[longer_side])
            )
            if len(level_counts) > depth or not should_split.any():
                return np.hstack(level_counts)
            nodes, paths, low, high = (
                array[should_split].repeat(2, 0) for array in (nodes, paths, low, high)
            )
            lower = np.arange(0, len(nodes), 2)
            axis = longer_side[1][should_split]
            high[lower, axis] = low[lower + 1, axis] = midpoints[should_split]
            paths = 2 * paths + np.arange(len(nodes)) % 2
            rows = rows[should_split[box_ids]]
            box_ids = (2 * np.cumsum(should_split) - 2)[box_ids[should_split[box_ids]]]
            rows, box_ids = _filter_within_margin(
                points,
                np.tile(rows, 2),
                np.concatenate([box_ids, box_ids + 1]),
                low,
                high,
            )

    def _close_leaves(self, groups: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Pair each point with the leaves of its group that it is in or near.

        Returns the rows point index and leaf node.
        """
        rows = np.arange(len(groups))
        nodes = self.roots[np.searchsorted(self.groups, groups)]
        matches = []
        while len(rows):
            is_leaf = self.last[nodes] == nodes
            matches.append(np.stack([rows[is_leaf], nodes[is_leaf]]))
            rows = np.tile(rows[~is_leaf], 2)
            lower = nodes[~is_leaf] + 1
            children = np.concatenate([lower, self.last[lower] + 1])
            rows, nodes = _filter_within_margin(
                points, rows, children, self.low, self.high
            )
        return np.hstack(matches)

    def sure_radius(self, tile: int, k: int) -> float:
        """Return a radius guaranteed to contain at least ``k`` points from anywhere in the tile.

        The bound holds because the tile's parent was split, so more than ``capacity`` points lie in
        or near it.
        """
        path = self.path(tile)
        return (
            2 * self.box(path[-2]).size
            if len(path) > 1 and k <= self.capacity
            else math.inf
        )

    def within_reach(
        self, tile: int, points: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Pair each of the tile's points with the other tiles within its search radius.

        Returns the rows point index and tile, sorted by point index.
        """
        path = self.path(tile)
        source_leaf = path[-1]
        edge_distances = np.minimum(
            points.T - self.low[source_leaf], self.high[source_leaf] - points.T
        ).min(axis=1)
        rows = np.flatnonzero(edge_distances < radii)
        nodes = np.full(len(rows), path[0])
        matches = [np.empty((2, 0), dtype=int)]
        while len(rows):
            in_radius = (
                _point_box_distances(points.T[rows], self.low[nodes], self.high[nodes])
                < radii[rows]
            )
            is_leaf = self.last[nodes] == nodes
            is_match = in_radius & is_leaf & (nodes != source_leaf)
            matches.append(
                np.stack(
                    [rows[is_match], np.searchsorted(self.leaves, nodes[is_match])]
                )
            )
            rows = np.tile(rows[in_radius & ~is_leaf], 2)
            lower = nodes[in_radius & ~is_leaf] + 1
            nodes = np.concatenate([lower, self.last[lower] + 1])
        pairs = np.hstack(matches)
        return pairs[:, np.argsort(pairs[0])]


def _filter_within_margin(
    points: np.ndarray,
    rows: np.ndarray,
    box_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the (point index, box) pairs in which the point is within the box's margin."""
    margins = _BOX_MARGIN * (high - low).max(axis=1)
    distances = _point_box_distances(
        points.take(rows, axis=1).T,
        low.take(box_ids, axis=0),
        high.take(box_ids, axis=0),
    )
    match_indices = np.flatnonzero(distances <= margins[box_ids])
    return rows[match_indices], box_ids[match_indices]


def _point_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its box. ``points`` has one row per point."""
    dx, dy = (
        values - values.clip(a, b) for values, a, b in zip(points.T, low.T, high.T)
    )
    return np.sqrt(dx * dx + dy * dy)
