"""Albers equal-area conic projection on an ellipsoid as Column expressions.

Follows Snyder (1987), *Map Projections: A Working Manual*, section 14.  The
constants of a projection are computed once on the driver from its handful
of parameters; the per-row work is a closed-form expression that Spark
compiles into the surrounding stage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlbersProjection:
    """Parameters of an Albers equal-area projection (degrees and metres)."""

    semi_major: float
    inverse_flattening: float
    latitude_of_origin: float
    central_meridian: float
    standard_parallel_1: float
    standard_parallel_2: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    @classmethod
    def from_row(cls, row) -> "AlbersProjection":
        """Build from a ``projection_parameters`` row (missing offsets are 0)."""
        return cls(
            semi_major=float(row["semi_major"]),
            inverse_flattening=float(row["inverse_flattening"]),
            latitude_of_origin=float(row["latitude_of_origin"]),
            central_meridian=float(row["central_meridian"]),
            standard_parallel_1=float(row["standard_parallel_1"]),
            standard_parallel_2=float(row["standard_parallel_2"]),
            false_easting=float(row["false_easting"] or 0.0),
            false_northing=float(row["false_northing"] or 0.0),
        )

    # -- constants -----------------------------------------------------------------
    @property
    def _e2(self) -> float:
        f = 1.0 / self.inverse_flattening
        return 2 * f - f * f

    def _q(self, phi: float) -> float:
        e2 = self._e2
        e = math.sqrt(e2)
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s)
                           - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self._e2 * s * s)

    def constants(self) -> tuple[float, float, float]:
        """Return ``(n, C, rho0)`` of the projection."""
        p1 = math.radians(self.standard_parallel_1)
        p2 = math.radians(self.standard_parallel_2)
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2 = self._q(p1), self._q(p2)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.semi_major * math.sqrt(c - n * self._q(math.radians(self.latitude_of_origin))) / n
        return n, c, rho0

    def project(self, lon: float, lat: float) -> tuple[float, float]:
        """Project one point on the driver (used for checks and grid bounds)."""
        n, c, rho0 = self.constants()
        rho = self.semi_major * math.sqrt(c - n * self._q(math.radians(lat))) / n
        theta = n * math.radians(lon - self.central_meridian)
        return (self.false_easting + rho * math.sin(theta),
                self.false_northing + rho0 - rho * math.cos(theta))

    # -- column expressions ----------------------------------------------------------
    def columns(self, lon, lat) -> tuple[Column, Column]:
        """Projected ``(x, y)`` Columns for longitude and latitude in degrees.

        Null in, null out.
        """
        lon = F.col(lon) if isinstance(lon, str) else lon
        lat = F.col(lat) if isinstance(lat, str) else lat
        n, c, rho0 = self.constants()
        e2 = self._e2
        e = math.sqrt(e2)
        s = F.sin(F.radians(lat))
        q = F.lit(1 - e2) * (s / (F.lit(1.0) - F.lit(e2) * s * s)
                             - F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
                             / F.lit(2 * e))
        rho = F.lit(self.semi_major) * F.sqrt(F.lit(c) - F.lit(n) * q) / F.lit(n)
        theta = F.lit(n) * F.radians(lon - F.lit(self.central_meridian))
        x = F.lit(self.false_easting) + rho * F.sin(theta)
        y = F.lit(self.false_northing) + F.lit(rho0) - rho * F.cos(theta)
        return x, y
