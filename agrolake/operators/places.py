"""Places on the globe and those near them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
KM_NEARBY = 50.0


def sound_coordinates() -> Column:
    """``latitude`` and ``longitude`` can be true: both given, in range, and not both 0."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def great_circle_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance over the ground between two places in degrees, by the haversine formula."""
    half = F.pow(F.sin(F.radians(to_lat - lat) / 2), 2) \
        + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * F.pow(F.sin(F.radians(to_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _axes() -> dict[str, Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}


def in_cube(places: DataFrame, km: float) -> DataFrame:
    """``places`` with the cube that each lies in (``_x``, ``_y``, ``_z``), of edges twice ``km`` long."""
    reach = km * 1.000001  # rounding must not lose a place at the very edge
    return places.withColumns({name: F.floor(EARTH_KM * at / (2 * reach)) for name, at in _axes().items()})


def in_cubes_within(places: DataFrame, km: float) -> DataFrame:
    """``places``, each repeated for every cube that has a point within ``km`` of it.

    These are two per axis at most, also at the poles and where longitudes wrap.
    """
    reach = km * 1.000001
    near = places.withColumns({name: F.array_distinct(F.array(F.floor((EARTH_KM * at - reach) / (2 * reach)),
                                                              F.floor((EARTH_KM * at + reach) / (2 * reach))))
                               for name, at in _axes().items()})
    for name in _axes():
        near = near.withColumn(name, F.explode(name))
    return near


def places_nearby(places: DataFrame, km: float = KM_NEARBY) -> DataFrame:
    """Pairs of distinct ``places`` (latitude, longitude) at most ``km`` apart, each place with itself
    too: the columns of the place, near_latitude, near_longitude and the distance ``km``."""
    own = in_cube(places.select("latitude", "longitude"), km)
    near = in_cubes_within(places.select("latitude", "longitude"), km).withColumnsRenamed(
        {"latitude": "near_latitude", "longitude": "near_longitude"})
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    return own.join(near, list(_axes())).withColumn("km", distance).filter(F.col("km") <= km).drop(*_axes())
