"""Great-circle distance from the cardholder's home to the merchant."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DEG_TO_RAD = 0.017453292519943295  # pi / 180


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    distance = 2 R atan2(sqrt(a), sqrt(1 - a)) with
    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2).  1 - a is computed
    directly, as the same term for the arc to the antipode of the second
    point (sin^2 of the mean latitude, cos^2 of half the longitude gap), so
    there is no cancellation near antipodes.  Both terms are clamped to [0, 1]
    so rounding cannot produce NaN; a NULL coordinate gives a NULL distance.
    """
    p1, p2 = lat1 * DEG_TO_RAD, lat2 * DEG_TO_RAD
    half_lon = (lon2 * DEG_TO_RAD - lon1 * DEG_TO_RAD) / 2
    s_lat, s_mid = F.sin((p2 - p1) / 2), F.sin((p1 + p2) / 2)
    s_lon, c_lon = F.sin(half_lon), F.cos(half_lon)
    both = F.cos(p1) * F.cos(p2)
    a = _unit(s_lat * s_lat + both * s_lon * s_lon)
    rest = _unit(s_mid * s_mid + both * c_lon * c_lon)
    return F.lit(radius_km * 2) * F.atan2(F.sqrt(a), F.sqrt(rest))


def _unit(x: Column) -> Column:
    return F.when(x > 1.0, F.lit(1.0)).when(x < 0.0, F.lit(0.0)).otherwise(x)




def register_distance(spark: SparkSession, name: str = "distance_km",
                      radius_km: float = EARTH_RADIUS_KM) -> str:
    """Register the clamped haversine distance as a SQL function of the session.

    The function is a SQL expression, not a Python UDF, so Catalyst inlines it
    into generated code wherever SQL or DataFrame code calls it by name.
    """
    d = DEG_TO_RAD
    half_lon = f"((lon2 * {d} - lon1 * {d}) / 2)"
    both = f"cos(lat1 * {d}) * cos(lat2 * {d})"
    a = (f"sin((lat2 * {d} - lat1 * {d}) / 2) * sin((lat2 * {d} - lat1 * {d}) / 2)"
         f" + {both} * sin({half_lon}) * sin({half_lon})")
    rest = (f"sin((lat1 * {d} + lat2 * {d}) / 2) * sin((lat1 * {d} + lat2 * {d}) / 2)"
            f" + {both} * cos({half_lon}) * cos({half_lon})")

    def unit(x: str) -> str:
        return f"CASE WHEN ({x}) > 1D THEN 1D WHEN ({x}) < 0D THEN 0D ELSE ({x}) END"

    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE "
        f"RETURN {radius_km * 2!r}D * atan2(sqrt({unit(a)}), sqrt({unit(rest)}))"
    )
    return name
