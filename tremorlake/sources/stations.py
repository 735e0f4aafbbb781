"""The station list: a small headerless CSV whose columns are code, longitude, latitude, depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.numbers import number
from tremorlake.schemas import STATION_TEXT


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw CSV with all four columns as text; see typed_stations."""
    return spark.read.schema(STATION_TEXT).option("header", "false").csv(path)


def typed_stations(raw: DataFrame) -> DataFrame:
    """Name and type the station columns. Codes stay exactly as written: a code with
    a trailing blank or in lower case is a different code and matches no pick."""
    return raw.select(
        F.col("station"),
        number(F.col("station_longitude")).alias("station_longitude"),
        number(F.col("station_latitude")).alias("station_latitude"),
        number(F.col("station_depth")).alias("station_depth"),
    )


def duplicate_station_codes(raw: DataFrame) -> DataFrame:
    """Codes listed more than once; each extra listing multiplies the picks joined to it."""
    return (
        raw.groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


# DuckDB statement for typed_stations over the raw station_csv table.
TYPED_STATIONS_SQL = r"""
SELECT station,
       TRY_CAST(regexp_replace(station_longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS station_longitude,
       TRY_CAST(regexp_replace(station_latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS station_latitude,
       TRY_CAST(regexp_replace(station_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) AS station_depth
FROM station_csv
"""

DUPLICATE_STATION_CODES_SQL = """
SELECT station, count(*) AS n_rows FROM station_csv GROUP BY station HAVING count(*) > 1
"""
