"""Great-circle and planar geometry as native column expressions.

Stored trip coordinates are radians; requests carry degrees. Every function states its unit and
never converts a column implicitly. All expressions are null-preserving: a null input gives a null
output (NaN inputs should be turned into nulls first, see ``sources.nan_to_null``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_KM_ALT = 6367.0
EARTH_RADIUS_MI = 3958.8
KM_PER_MILE = 1.609344

# Landmark points (latitude, longitude in degrees), the set that reproduces the stored
# two-ended landmark columns: JFK, Newark, LaGuardia, Statue of Liberty, city centre.
LANDMARKS_FITTED = {
    "jfk": (40.639722, -73.778889),
    "ewr": (40.692500, -74.168611),
    "lga": (40.777250, -73.872611),
    "sol": (40.689200, -74.044500),
    "nyc": (40.714167, -74.006389),
}
# Nominal positions of the same five places (latitude, longitude in degrees).
LANDMARKS_NOMINAL = {
    "jfk": (40.6413, -73.7781),
    "ewr": (40.6895, -74.1745),
    "lga": (40.7769, -73.8740),
    "sol": (40.6892, -74.0445),
    "nyc": (40.7128, -74.0060),
}
AIRPORTS = ("jfk", "ewr", "lga")

# Candidate points for auditing the stored landmark columns (latitude, longitude in degrees).
LANDMARK_CANDIDATES = {
    "JFK": (40.6413, -73.7781),
    "LGA": (40.7769, -73.8740),
    "EWR": (40.6895, -74.1745),
    "SOL": (40.5795, -74.1502),
    "NYC_center": (40.7128, -74.0060),
    "NYC_midtown": (40.7549, -73.9840),
    "NYC_brooklyn": (40.6782, -73.9442),
}

# Inclusive bounding boxes: (lat_lo, lat_hi, lon_lo, lon_hi) in degrees unless noted.
BOXES = {
    "metro": (40.4, 41.3, -74.3, -72.9),
    "city": (40.45, 40.95, -74.30, -73.65),
    "boroughs": (40.4774, 40.9176, -74.2591, -73.7004),
    "radian": (0.68, 0.74, -1.35, -1.25),  # radians
    "area": (39.5, 41.5, -75.0, -72.5),
    "area_north": (40.0, 41.5, -75.0, -72.5),
    "region": (38.9, 42.4, -77.4, -71.6),
    "globe": (-90.0, 90.0, -180.0, 180.0),
}


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def to_radians(x: Column | str) -> Column:
    return F.radians(_c(x))


def to_degrees(x: Column | str) -> Column:
    return F.degrees(_c(x))


def clip01(a: Column) -> Column:
    """Clip to [0, 1] keeping nulls null (``least``/``greatest`` would skip the null)."""
    return F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)


def haversine(
    lat1: Column | str | float,
    lon1: Column | str | float,
    lat2: Column | str | float,
    lon2: Column | str | float,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """2R·asin(√a), a = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2) clipped to [0, 1]; inputs in radians."""
    p1, l1, p2, l2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    a = F.pow(F.sin((p2 - p1) / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2.0), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(clip01(a)))


def haversine_deg(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """``haversine`` for inputs in degrees."""
    return haversine(to_radians(_c(lat1)), to_radians(_c(lon1)), to_radians(_c(lat2)), to_radians(_c(lon2)), radius)


def planar_distance(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM, metric: str = "euclidean") -> Column:
    """R·√(Δφ² + Δλ²) (``euclidean``) or R·(|Δφ| + |Δλ|) (``manhattan``); radians, no latitude correction."""
    dphi = _c(lat2) - _c(lat1)
    dlam = _c(lon2) - _c(lon1)
    if metric == "euclidean":
        return F.lit(radius) * F.sqrt(dphi * dphi + dlam * dlam)
    if metric == "manhattan":
        return F.lit(radius) * (F.abs(dphi) + F.abs(dlam))
    raise ValueError(f"unknown metric {metric!r}")


def initial_bearing(lat1, lon1, lat2, lon2) -> Column:
    """θ = atan2(sin Δλ·cos φ2, cos φ1·sin φ2 − sin φ1·cos φ2·cos Δλ), radians in [-π, π]."""
    p1, l1, p2, l2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    dl = l2 - l1
    return F.atan2(F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl))


def trip_bearing(lat1, lon1, lat2, lon2, convention: str = "stored") -> Column:
    """Bearing in one of the project's conventions.

    ``stored``: -θ in radians (the export's convention); ``radians``: θ; ``degrees``: θ in signed
    degrees; ``compass``: clockwise from north in [0, 360).
    """
    theta = initial_bearing(lat1, lon1, lat2, lon2)
    if convention == "stored":
        return -theta
    if convention == "radians":
        return theta
    if convention == "degrees":
        return F.degrees(theta)
    if convention == "compass":
        return F.pmod(F.degrees(theta), F.lit(360.0))
    raise ValueError(f"unknown convention {convention!r}")


def landmark_distance(lat_rad, lon_rad, point_deg: tuple[float, float], radius: float = EARTH_RADIUS_KM) -> Column:
    """km from a point given in radians to a landmark given in degrees."""
    plat, plon = point_deg
    return haversine(lat_rad, lon_rad, math.radians(plat), math.radians(plon), radius)


def landmark_distances(
    landmarks: dict[str, tuple[float, float]] = LANDMARKS_FITTED,
    ends: str = "both",
    pickup=("pickup_latitude", "pickup_longitude"),
    dropoff=("dropoff_latitude", "dropoff_longitude"),
    suffix: str = "_dist",
    radius: float = EARTH_RADIUS_KM,
) -> dict[str, Column]:
    """Distance columns to each landmark: the two-ended sum (``both``), ``pickup`` or ``dropoff`` only."""
    out = {}
    for name, point in landmarks.items():
        p = landmark_distance(pickup[0], pickup[1], point, radius)
        d = landmark_distance(dropoff[0], dropoff[1], point, radius)
        if ends == "both":
            out[f"{name}{suffix}"] = p + d
        elif ends == "pickup":
            out[f"{name}{suffix}"] = p
        elif ends == "dropoff":
            out[f"{name}{suffix}"] = d
        else:
            raise ValueError(f"unknown ends {ends!r}")
    return out


def near_any(lat_rad, lon_rad, points_deg, km: float = 2.0, radius: float = EARTH_RADIUS_KM) -> Column:
    """True when the point (radians) is strictly within ``km`` of any of the points (degrees)."""
    conds = [landmark_distance(lat_rad, lon_rad, p, radius) < km for p in points_deg]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def airport_flag(
    pickup=("pickup_latitude", "pickup_longitude"),
    dropoff=("dropoff_latitude", "dropoff_longitude"),
    km: float = 2.0,
    landmarks: dict[str, tuple[float, float]] = LANDMARKS_FITTED,
) -> Column:
    """1 when either end (radians) is strictly within ``km`` of JFK, EWR or LGA, else 0; null when unknown."""
    points = [landmarks[a] for a in AIRPORTS]
    flag = near_any(pickup[0], pickup[1], points, km) | near_any(dropoff[0], dropoff[1], points, km)
    known = F.lit(True)
    for c in (*pickup, *dropoff):
        known = known & _c(c).isNotNull()
    return F.when(known, flag.cast("int"))


def in_box_deg(lat_deg: Column, lon_deg: Column, box: str | tuple[float, float, float, float]) -> Column:
    """Inclusive box test on coordinates in degrees; null or NaN fails."""
    lat_lo, lat_hi, lon_lo, lon_hi = BOXES[box] if isinstance(box, str) else box
    return (
        lat_deg.between(lat_lo, lat_hi)
        & lon_deg.between(lon_lo, lon_hi)
        & ~F.isnan(lat_deg)
        & ~F.isnan(lon_deg)
    )


def in_box_rad(lat: str, lon: str, box: str | tuple[float, float, float, float], slack: float = 1e-9) -> Column:
    """Inclusive box test on radian columns, matching ``in_box_deg`` on their degree values exactly.

    The first conjunct compares the stored column with converted bounds (slightly widened), so
    Parquet row-group statistics can skip data; the second repeats the exact test in degrees.
    """
    lat_lo, lat_hi, lon_lo, lon_hi = BOXES[box] if isinstance(box, str) else box
    coarse = F.col(lat).between(math.radians(lat_lo) - slack, math.radians(lat_hi) + slack) & F.col(lon).between(
        math.radians(lon_lo) - slack, math.radians(lon_hi) + slack
    )
    return coarse & in_box_deg(F.degrees(lat), F.degrees(lon), (lat_lo, lat_hi, lon_lo, lon_hi))


def repair_unit(c: Column | str, kind: str) -> Column:
    """A cell whose magnitude is impossible in radians (lon > π, lat > π/2) is read as degrees."""
    col = _c(c)
    limit = math.pi if kind == "lon" else math.pi / 2.0
    return F.when(F.abs(col) > limit, F.radians(col)).otherwise(col)
