"""Fitted model parameters: scaling bounds, cluster centers and per-cluster thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Row

AXES = ("x", "y")
SCALED_AXES = ("x_norm", "y_norm")
CENTER_AXES = ("cx", "cy")

# Detection defaults: cluster count, k-means iterations, threshold multiplier, k values to sweep.
DEFAULT_K = 100
DEFAULT_MAX_ITER = 50
DEFAULT_N_SIGMA = 4.0
SWEEP_KS = (5, 10, 20, 50)

# Caps the row count of every per-cluster table, which makes those tables safe to broadcast.
MAX_CENTERS = 4096


@dataclass(frozen=True)
class Bounds:
    """The minimum and maximum value of each axis."""

    lows: tuple[float, ...]
    highs: tuple[float, ...]


@dataclass(frozen=True, eq=False)
class Model:
    """Cluster centers in scaled coordinates, with the bounds used for scaling.

    ``centers`` has one row per cluster, in ascending order of ``cluster_nos``, which defaults to
    ``range(k)``. ``thresholds`` and ``sizes`` describe the baseline points that the model was
    calibrated on, and omit clusters with no baseline points. ``deployed_at`` is in microseconds
    since the epoch.
    """

    name: str
    bounds: Bounds
    centers: np.ndarray
    cluster_nos: tuple[int, ...] = ()
    thresholds: Mapping[int, float] = field(default_factory=dict)
    sizes: Mapping[int, int] = field(default_factory=dict)
    deployed_at: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "centers", np.asarray(self.centers, dtype=float))
        object.__setattr__(
            self, "cluster_nos", tuple(self.cluster_nos or range(self.k))
        )
        if not 1 <= self.k <= MAX_CENTERS:
            raise ValueError(
                f"model {self.name!r} needs 1 to {MAX_CENTERS} centres, not {self.k}"
            )
        if self.centers.shape != (len(self.cluster_nos), len(self.bounds.lows)):
            raise ValueError(
                f"model {self.name!r} needs one value per cluster and axis"
            )
        if list(self.cluster_nos) != sorted(set(self.cluster_nos)):
            raise ValueError(
                f"model {self.name!r} needs distinct, ascending cluster numbers"
            )

    @property
    def k(self) -> int:
        """The number of centers, including empty clusters and duplicate centers."""
        return len(self.centers)

    def with_baseline(self, stats: Mapping[int, Row]) -> Model:
        """Return a copy of this model calibrated with each cluster's ``n`` and ``threshold``."""
        thresholds = {cluster_no: row.threshold for cluster_no, row in stats.items()}
        return replace(
            self,
            thresholds=thresholds,
            sizes={cluster_no: row.n for cluster_no, row in stats.items()},
        )
