"""Flat-earth projection used by the locators: km east and north of an epicentre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude, as the location methods define it.
KM_PER_DEGREE = 111.1


def east_km(lon: Column, lat0: Column, lon0: Column) -> Column:
    return (lon - lon0) * F.lit(KM_PER_DEGREE) * F.cos(F.radians(lat0))


def north_km(lat: Column, lat0: Column) -> Column:
    return (lat - lat0) * F.lit(KM_PER_DEGREE)


def lon_from_east(x_km: Column, lat0: Column, lon0: Column) -> Column:
    return lon0 + x_km / (F.lit(KM_PER_DEGREE) * F.cos(F.radians(lat0)))


def lat_from_north(y_km: Column, lat0: Column) -> Column:
    return lat0 + y_km / F.lit(KM_PER_DEGREE)
