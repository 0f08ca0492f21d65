"""WGS84 degrees to UTM metres and back, in built-in expressions.

Uses Krüger's series to fourth order, which is good to well under a millimetre inside a zone (Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85, 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, radians, sin, when

from streetloom.functions.geometry import is_finite

# EPSG codes: WGS84 degrees, and the numbers to which a UTM zone is added.
WGS84 = 4326
UTM_NORTH = 32600
UTM_SOUTH = 32700

# The WGS84 ellipsoid and the UTM grid.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000.0
FALSE_NORTHING_SOUTH = 10_000_000.0
SOUTH_LIMIT, NORTH_LIMIT = -80, 84

_N = FLATTENING / (2 - FLATTENING)
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
SCALED_RADIUS = SCALE_FACTOR * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
SERIES = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    6: 61 * _N**3 / 240 - 103 * _N**4 / 140,
    8: 49561 * _N**4 / 161280,
}
# The series back to the conformal sphere, and from its latitude to the ellipsoid's.
_INVERSE_SERIES = {
    2: _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    4: _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    6: 17 * _N**3 / 480 - 37 * _N**4 / 840,
    8: 4397 * _N**4 / 161280,
}
_LATITUDE_SERIES = {
    2: 2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    4: 7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    6: 56 * _N**3 / 15 - 136 * _N**4 / 35,
    8: 4279 * _N**4 / 630,
}
# How far from the equator a point can be and still be turned back into degrees.
_GRID_HEIGHT = 9_400_000.0


@dataclass(frozen=True)
class Projection:
    """From WGS84 to one UTM zone, or from any SRID to itself. Other pairs are refused.

    Points outside the zone are taken for stray ones and get no coordinates. For a region that straddles the
    zone's edge, ``margin`` widens the accepted area by that many degrees.
    """

    source_srid: int = WGS84
    target_srid: int = UTM_NORTH + 18
    margin: float = 0.0

    def __post_init__(self) -> None:
        is_utm = (
            self.target_srid - self._zone in (UTM_NORTH, UTM_SOUTH)
            and 1 <= self._zone <= 60
        )
        if self.source_srid != self.target_srid and not (
            self.source_srid == WGS84 and is_utm
        ):
            raise ValueError(
                f"cannot project from SRID {self.source_srid} to SRID {self.target_srid}"
            )

    @property
    def _zone(self) -> int:
        return self.target_srid % 100

    def covers(self, lat: Column, lon: Column) -> Column:
        """True for the points that this projection accepts."""
        if self.source_srid == self.target_srid:
            return is_finite(lat, lon)
        south, north = (
            (SOUTH_LIMIT, self.margin)
            if self.target_srid > UTM_SOUTH
            else (0 - self.margin, NORTH_LIMIT)
        )
        west = 6 * self._zone - 186
        return lat.between(south, north) & lon.between(
            west - self.margin, west + 6 + self.margin
        )

    def apply(
        self, rows: DataFrame, lat: str, lon: str, x: str = "x", y: str = "y"
    ) -> DataFrame:
        """Add map coordinates ``x`` and ``y``, null where the point is not covered."""
        covered = self.covers(col(lat), col(lon))
        if self.source_srid == self.target_srid:
            sources = {x: lon, y: lat}
            return rows.withColumns(
                {
                    to: when(covered, col(of).cast("double"))
                    for to, of in sources.items()
                }
            )
        return _to_utm(rows, lat, lon, when(covered, self.target_srid), x, y)


@dataclass(frozen=True)
class PerRowUtmProjection:
    """From WGS84 to the UTM zone in each row's column ``srid``, for feeds from many places in one table.

    Points within ``reach`` degrees of the zone's central meridian are accepted, even across the zone's edge, the
    equator or longitude 180. The placeholder (0, 0) is not.
    """

    reach: float = 6.0
    target_srid = None

    def covers(self, lat: Column, lon: Column) -> Column:
        apart = F.abs(lon.cast("double") - (col("srid") % 100 * 6 - 183))
        return is_valid_location(lat, lon) & (
            (apart <= self.reach) | (apart >= 360 - self.reach)
        )

    def apply(
        self, rows: DataFrame, lat: str, lon: str, x: str = "x", y: str = "y"
    ) -> DataFrame:
        return _to_utm(
            rows, lat, lon, when(self.covers(col(lat), col(lon)), col("srid")), x, y
        )


def utm_srid(lat: Column, lon: Column) -> Column:
    """The SRID of the UTM zone that a point lies in. Null outside the UTM grid."""
    on_grid = lat.between(SOUTH_LIMIT, NORTH_LIMIT) & (lon >= -180) & (lon < 180)
    srid = (
        when(lat >= 0, UTM_NORTH).otherwise(UTM_SOUTH)
        + 31
        + floor(lon.cast("double") / 6)
    )
    return when(on_grid, srid.cast("int"))


def is_valid_location(lat: Column, lon: Column) -> Column:
    """True on the UTM grid, except at (0, 0), which feeds write for an unknown position."""
    return utm_srid(lat, lon).isNotNull() & ((lat != 0) | (lon != 0))


def project_to_local_utm(rows: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add ``srid``, the UTM zone that each point lies in, and ``x, y`` in that zone. Null outside the UTM grid."""
    return _to_utm(
        rows.withColumn("srid", utm_srid(col(lat), col(lon))),
        lat,
        lon,
        col("srid"),
        "x",
        "y",
    )


def is_on_grid(x: str, y: str, srid: int) -> Column:
    """True for the points of the UTM zone ``srid`` that :func:`to_degrees` can take."""
    from_equator = FALSE_NORTHING_SOUTH - col(y) if srid > UTM_SOUTH else col(y)
    return col(x).between(0, 2 * FALSE_EASTING) & from_equator.between(0, _GRID_HEIGHT)


def to_degrees(rows: DataFrame, x: str, y: str, srid: int) -> DataFrame:
    """Replace the metres ``x`` and ``y`` in the UTM zone ``srid`` by longitude and latitude."""
    meridian = Projection(WGS84, srid).target_srid % 100 * 6 - 183
    north = " + ".join(
        f"{c!r}D * sin({k} * _xi) * cosh({k} * _eta)"
        for k, c in _INVERSE_SERIES.items()
    )
    east = " + ".join(
        f"{c!r}D * cos({k} * _xi) * sinh({k} * _eta)"
        for k, c in _INVERSE_SERIES.items()
    )
    bulge = " + ".join(f"{c!r}D * sin({k} * _chi)" for k, c in _LATITUDE_SERIES.items())
    northing = col(y) - (FALSE_NORTHING_SOUTH if srid > UTM_SOUTH else 0.0)
    longitude = expr(
        f"pmod({meridian + 180} + degrees(atan2(sinh(_v), cos(_u))), 360) - 180"
    )
    return (
        rows.withColumns(
            {
                "_xi": northing / SCALED_RADIUS,
                "_eta": (col(x) - FALSE_EASTING) / SCALED_RADIUS,
            }
        )
        .withColumns({"_u": expr(f"_xi - ({north})"), "_v": expr(f"_eta - ({east})")})
        .withColumn("_chi", expr("asin(sin(_u) / cosh(_v))"))
        .withColumns({x: longitude, y: expr(f"degrees(_chi + {bulge})")})
        .drop("_xi", "_eta", "_u", "_v", "_chi")
    )


def _to_utm(
    rows: DataFrame, lat: str, lon: str, srid: Column, x: str, y: str
) -> DataFrame:
    """Project into the zone ``srid``, which may differ by row. Each term has its own column and is computed once."""
    east = " + ".join(
        f"{c!r}D * cos({k} * _xi) * sinh({k} * _eta)" for k, c in SERIES.items()
    )
    north = " + ".join(
        f"{c!r}D * sin({k} * _xi) * cosh({k} * _eta)" for k, c in SERIES.items()
    )
    false_northing = when(srid > UTM_SOUTH, FALSE_NORTHING_SOUTH).otherwise(0.0)
    return (
        rows.withColumns(
            {
                "_sin": sin(radians(col(lat).cast("double"))),
                "_lam": radians(col(lon).cast("double") - (srid % 100 * 6 - 183)),
            }
        )
        .withColumn(
            "_tau",
            expr(
                f"sinh(atanh(_sin) - {ECCENTRICITY!r}D * atanh({ECCENTRICITY!r}D * _sin))"
            ),
        )
        .withColumns(
            {
                "_xi": expr("atan2(_tau, cos(_lam))"),
                "_eta": expr("atanh(sin(_lam) / sqrt(1 + _tau * _tau))"),
            }
        )
        .withColumns(
            {
                x: expr(f"{FALSE_EASTING!r}D + {SCALED_RADIUS!r}D * (_eta + {east})"),
                y: expr(f"{SCALED_RADIUS!r}D * (_xi + {north})") + false_northing,
            }
        )
        .drop("_sin", "_lam", "_tau", "_xi", "_eta")
    )
