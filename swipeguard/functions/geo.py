"""Great-circle distance and travel speed as column expressions.

Distance uses the spherical law of cosines with a mile-based scale: the arc in
degrees times 60 nautical-mile minutes, times 1.1515 statute miles per nautical
mile, times 1.609344 km per mile (111.18957696 km per degree).  The cosine term
is clamped to [-1, 1] so rounding can never produce NaN, identical points give
exactly 0, and a missing coordinate gives null rather than a distance.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of arc: 60 minutes x 1.1515 miles x 1.609344 km.
KM_PER_DEGREE = 60 * 1.1515 * 1.609344
# Speed given when no time has elapsed since the last genuine transaction.
MAX_SPEED = sys.float_info.max
# Rule 3 threshold in km per second (900 km/h).
SPEED_LIMIT_KMPS = 0.25


def _rad(deg: Column) -> Column:
    return deg * F.lit(math.pi) / F.lit(180.0)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two points given in degrees; null if any is null."""
    cos_arc = (F.sin(_rad(lat1)) * F.sin(_rad(lat2))
               + F.cos(_rad(lat1)) * F.cos(_rad(lat2)) * F.cos(_rad(lon1 - lon2)))
    clamped = F.least(F.greatest(cos_arc, F.lit(-1.0)), F.lit(1.0))
    arc_deg = F.acos(clamped) * F.lit(180.0) / F.lit(math.pi)
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    same = (lat1 == lat2) & (lon1 == lon2)
    return (F.when(any_null, F.lit(None).cast("double"))
            .when(same, F.lit(0.0))
            .otherwise(arc_deg * F.lit(KM_PER_DEGREE)))


def elapsed_seconds(now: Column, previous: Column) -> Column:
    """Signed whole seconds from ``previous`` to ``now``."""
    return F.unix_seconds(now) - F.unix_seconds(previous)


def speed_kmps(distance: Column, seconds: Column) -> Column:
    """km/s, or the largest double when no time (or negative time) has elapsed."""
    return F.when(seconds > 0, distance / seconds).otherwise(F.lit(MAX_SPEED))


def distance_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance for one pair of points, used inside per-card folds."""
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    r = math.pi / 180.0
    c = (math.sin(lat1 * r) * math.sin(lat2 * r)
         + math.cos(lat1 * r) * math.cos(lat2 * r) * math.cos((lon1 - lon2) * r))
    c = min(max(c, -1.0), 1.0)
    return math.acos(c) * 180.0 / math.pi * KM_PER_DEGREE
