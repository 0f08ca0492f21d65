"""Network build configuration."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Literal

from streetloom.functions.projection import PerRowUtmProjection, Projection

MILLIMETRE = 0.001


@dataclass(frozen=True)
class Settings:
    """Tolerances and algorithm options for a network build. Distances are in map units (metres in UTM).

    Attributes:
        projection: transform from degrees to map units; its target SRID is recorded with every geometry table.
        duplicate_radius: buffer radius around a link's midpoint. Links whose buffers intersect are near duplicates.
        snap: snapping tolerance. Nodes within this distance of a link are treated as lying on it.
        collapse: ``"exact"`` merges identical endpoints into one node; ``"cluster"`` merges each density cluster.
        cluster_radius: neighbourhood radius for density clustering.
        cluster_min_points: minimum endpoints in a neighbourhood, including the point itself, to form a cluster.
        split: ``"nearest"`` connects each node on a link to its nearest neighbour, which can leave gaps;
            ``"chain"`` connects the nodes in order along the link, which leaves no gaps.
        tie: distances within this tolerance of the minimum are tied when selecting the nearest node. Use about
            a millimetre for computed coordinates, so that floating-point error does not affect the choice.
        merge: merge lines end to end before splitting them into links, so link direction is consistent per street.
    """

    projection: Projection | PerRowUtmProjection = field(default_factory=Projection)
    duplicate_radius: float = 0.25
    snap: float = 0.4
    collapse: Literal["exact", "cluster"] = "exact"
    cluster_radius: float = 1.0
    cluster_min_points: int = 2
    split: Literal["nearest", "chain"] = "nearest"
    tie: float = 0.0
    merge: bool = False

    def __post_init__(self) -> None:
        if self.collapse not in ("exact", "cluster"):
            raise ValueError(
                f"collapse must be 'exact' or 'cluster', not {self.collapse!r}"
            )
        if self.split not in ("nearest", "chain"):
            raise ValueError(f"split must be 'nearest' or 'chain', not {self.split!r}")
        for name in ("duplicate_radius", "snap", "cluster_radius", "tie"):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must be zero or more")

    def in_srid(self, srid: int) -> Settings:
        """Return a copy of these settings for input that is already projected to ``srid``."""
        return replace(self, projection=Projection(srid, srid))


LAYER_SETTINGS = Settings()
"""Defaults for layers that are already in map units."""

FEED_SETTINGS = Settings(tie=MILLIMETRE)
"""Defaults for feeds, whose coordinates are computed by projection."""

WORLD_SETTINGS = replace(FEED_SETTINGS, projection=PerRowUtmProjection())
"""Defaults for a directory of feeds from multiple regions, each built in its local UTM zone."""
