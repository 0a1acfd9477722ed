"""Geographic Column expressions: great-circle distance, base distance, geohash, grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_MILE = 1609.344
# Metres spanned by one degree of latitude on the sphere used by haversine_m.
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0

# Base-32 alphabet of the standard geohash.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    s_phi = F.sin((p2 - p1) / 2)
    s_lmb = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    a = s_phi * s_phi + F.cos(p1) * F.cos(p2) * s_lmb * s_lmb
    a = F.least(a, F.lit(1.0))
    return F.lit(2.0) * F.asin(F.sqrt(a)) * F.lit(EARTH_RADIUS_M)


def base_distance_miles(lat: Column, lon: Column, base_lat: float, base_lon: float,
                        miles_per_degree: float = 69.0, legacy_radians: bool = False) -> Column:
    """Miles from a base point: 69 x the law-of-cosines central angle in degrees.

    The cosine is clamped to [-1, 1]; the result is null unless both coordinates
    are present. ``legacy_radians`` multiplies by the angle in radians instead,
    which reproduces the undersized figures of older extracts.
    """
    b_lat = math.radians(base_lat)
    r_lat = F.radians(lat)
    cosang = (F.lit(math.sin(b_lat)) * F.sin(r_lat)
              + F.lit(math.cos(b_lat)) * F.cos(r_lat) * F.cos(F.radians(lon - F.lit(base_lon))))
    ang = F.acos(F.least(F.greatest(cosang, F.lit(-1.0)), F.lit(1.0)))
    ang = ang if legacy_radians else F.degrees(ang)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.lit(miles_per_degree) * ang)


def _interleaved(more: int, fewer: int) -> int:
    """Five bits, by turns from a number of three bits and one of two."""
    return sum(((more >> k) & 1) << 2 * k for k in range(3)) + sum(((fewer >> k) & 1) << 2 * k + 1 for k in range(2))


#: Geohash characters by the bits of lon, then of lat: where lon has three of the five, and where lat has.
_INTERLEAVED = ("".join(GEOHASH_ALPHABET[_interleaved(lon, lat)] for lon in range(8) for lat in range(4)),
                "".join(GEOHASH_ALPHABET[_interleaved(lat, lon)] for lon in range(4) for lat in range(8)))


def geohash(lat: Column, lon: Column, precision: int = 7) -> Column:
    """Standard base-32 geohash, longitude bit first; null without both coordinates.

    Each character is looked up by its bits of the two cell indices, so no loop
    over bits runs for a row.
    """
    bits = 5 * precision
    lon_bits = (bits + 1) // 2
    lat_bits = bits // 2
    x = F.floor((lon + 180.0) / 360.0 * float(1 << lon_bits)).cast("long")
    y = F.floor((lat + 90.0) / 180.0 * float(1 << lat_bits)).cast("long")
    x = F.least(F.greatest(x, F.lit(0).cast("long")), F.lit((1 << lon_bits) - 1).cast("long"))
    y = F.least(F.greatest(y, F.lit(0).cast("long")), F.lit((1 << lat_bits) - 1).cast("long"))
    # Character i holds bits 5i to 5i + 4 of the code, where even bits come from lon and odd ones from lat.
    chars = []
    for i in range(precision):
        end = 5 * (i + 1)
        lon_part = F.shiftright(x, lon_bits - (end + 1) // 2).bitwiseAND(F.lit(3 if i % 2 else 7))
        lat_part = F.shiftright(y, lat_bits - end // 2).bitwiseAND(F.lit(7 if i % 2 else 3))
        place = lon_part * (8 if i % 2 else 4) + lat_part + 1
        chars.append(F.substring(F.lit(_INTERLEAVED[i % 2]), place.cast("int"), 1))
    ok = lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
    return F.when(ok, F.concat(*chars))


class Grid:
    """Latitude-banded grid for radius joins, independent of the data.

    Rows are bands of equal height, at least ``radius_m`` tall. Each band has
    its own column width: the cell height stretched by 1 / cos of the largest
    latitude within one band of it, so that two points within the radius are
    always in the same or adjacent rows, and in the same or adjacent columns
    of the partner's band (a 3 x 3 neighbourhood). Near the poles a band has a
    single column. Columns wrap at the antimeridian.
    """

    def __init__(self, radius_m: float, margin: float = 1.01):
        self.radius_m = radius_m
        self.dlat = radius_m * margin / METRES_PER_DEGREE

    def row(self, lat: Column) -> Column:
        return F.floor(lat / F.lit(self.dlat)).cast("long")

    def _width(self, row: Column) -> Column:
        lo = F.abs((row - 1) * F.lit(self.dlat))
        hi = F.abs((row + 2) * F.lit(self.dlat))
        reach = F.least(F.greatest(lo, hi), F.lit(89.0))
        return F.lit(self.dlat) / F.cos(F.radians(reach))

    def _ncols(self, row: Column) -> Column:
        return F.greatest(F.floor(F.lit(360.0) / self._width(row)), F.lit(1)).cast("long")

    def col(self, row: Column, lon: Column) -> Column:
        """Column of a longitude within a given band row."""
        c = F.floor((lon + 180.0) / self._width(row)).cast("long")
        return F.pmod(c, self._ncols(row))

    def cell(self, lat: Column, lon: Column) -> Column:
        r = self.row(lat)
        return F.struct(r.alias("cell_row"), self.col(r, lon).alias("cell_col"))

    def neighbours(self, lat: Column, lon: Column) -> Column:
        """Distinct (row, col) structs of the nine cells that can hold a partner."""
        r = self.row(lat)
        cells = []
        for dr in (-1, 0, 1):
            rr = r + dr
            c = self.col(rr, lon)
            n = self._ncols(rr)
            for dc in (-1, 0, 1):
                cells.append(F.struct(rr.alias("cell_row"), F.pmod(c + dc, n).alias("cell_col")))
        return F.array_distinct(F.array(*cells))
