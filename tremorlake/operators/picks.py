"""From nested events to located picks: explode, join stations, keep usable P picks, project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.schemas import LOCATED_PICK_COLUMNS

EXPLODED_COLUMNS = [
    "event_id",
    "event_type",
    "ref_time",
    "latitude",
    "longitude",
    "station",
    "arrival_time",
    "phase",
    "uncertainty",
]
#: What locating an event reads of it; the search in depth also takes uncertainties.
LOCATING_COLUMNS = [c for c in EXPLODED_COLUMNS if c != "uncertainty"]


def explode_picks(events: DataFrame) -> DataFrame:
    """One row per pick, of every phase. Events with null or empty picks give no row.

    Picks that were read without their uncertainty give rows without it.
    """
    read = events.schema["picks"].dataType.elementType.names
    return events.select(
        "event_id", "event_type", "ref_time", "latitude", "longitude", F.explode("picks").alias("p")
    ).select(
        "event_id",
        "event_type",
        "ref_time",
        "latitude",
        "longitude",
        F.col("p.station").alias("station"),
        F.col("p.arrival_time").alias("arrival_time"),
        F.col("p.phase").alias("phase"),
        *([F.col("p.uncertainty").alias("uncertainty")] if "uncertainty" in read else []),
    )


def join_picks_stations(picks: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner equi-join of exploded picks with typed stations on the exact station code.

    Picks at unlisted codes drop out and a code listed k times yields k rows. The
    station list is small, so Spark broadcasts it and the pick side is not shuffled.
    """
    side = stations.select("station", "station_latitude", "station_longitude")
    return picks.join(side, "station", "inner").select(*LOCATED_PICK_COLUMNS)


def usable_pick():
    """Predicate of a pick the grid search can use: phase exactly P, known station and time."""
    return (
        (F.col("phase") == "P")
        & F.col("station_latitude").isNotNull()
        & F.col("station_longitude").isNotNull()
        & F.col("arrival_time").isNotNull()
    )


def filter_p_picks(located: DataFrame) -> DataFrame:
    """Located picks that the grid search uses: direct P arrivals with known coordinates."""
    return located.where(usable_pick())


def project_local_km(usable: DataFrame) -> DataFrame:
    """Station position in km east (x) and north (y) of the catalog epicentre, and the
    arrival in seconds after the catalog origin time."""
    lat0, lon0 = F.col("latitude"), F.col("longitude")
    return usable.select(
        "event_id",
        "station",
        geo.east_km(F.col("station_longitude"), lat0, lon0).alias("x_km"),
        geo.north_km(F.col("station_latitude"), lat0).alias("y_km"),
        (F.col("arrival_time") - F.col("ref_time")).alias("t_obs"),
    )


def unknown_station_picks(picks: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station code missing from the station list: picks lost and events touched."""
    codes = stations.select("station")
    return (
        picks.join(codes, "station", "left_anti")
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_picks"), F.countDistinct("event_id").alias("n_events"))
    )


def header_count_mismatch(events: DataFrame) -> DataFrame:
    """Events whose header station or phase counts disagree with their picks.

    Counted per row from the nested array, so no shuffle is needed.
    """
    pick_count = F.when(F.col("picks").isNull(), 0).otherwise(F.size("picks"))
    stations = F.array_compact(F.transform("picks", lambda p: p["station"]))
    station_count = F.coalesce(F.size(F.array_distinct(stations)), F.lit(0))
    return (
        events.select(
            "event_id",
            "n_stations",
            "n_phases",
            pick_count.cast("int").alias("pick_count"),
            station_count.cast("int").alias("station_count"),
        )
        .where(
            ~F.col("n_phases").eqNullSafe(F.col("pick_count"))
            | ~F.col("n_stations").eqNullSafe(F.col("station_count"))
        )
    )


# DuckDB statements over the quake_catalog and station_csv tables.
EXPLODED_PICKS_SQL = """
SELECT event_id, event_type, ref_time, latitude, longitude,
       p.station AS station, p.arrival_time AS arrival_time, p.phase AS phase,
       p.uncertainty AS uncertainty
FROM (SELECT *, unnest(picks) AS p FROM quake_catalog)
"""

TYPED_STATIONS_CTE = r"""
stations AS (
  SELECT station,
         TRY_CAST(regexp_replace(station_longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS station_longitude,
         TRY_CAST(regexp_replace(station_latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS station_latitude,
         TRY_CAST(regexp_replace(station_depth, '^\s+|\s+$', '', 'g') AS DOUBLE) AS station_depth
  FROM station_csv)
"""

LOCATED_PICKS_CTE = (
    "WITH picks AS ("
    + EXPLODED_PICKS_SQL
    + "),"
    + TYPED_STATIONS_CTE
    + """,
located AS (
  SELECT p.event_id, p.latitude, p.longitude, s.station_latitude, s.station_longitude,
         p.station, p.event_type, p.phase, p.ref_time, p.arrival_time
  FROM picks p JOIN stations s ON p.station = s.station),
usable AS (
  SELECT * FROM located
  WHERE phase = 'P' AND station_latitude IS NOT NULL AND station_longitude IS NOT NULL
    AND arrival_time IS NOT NULL),
projected AS (
  SELECT event_id, station,
         (station_longitude - longitude) * 111.1 * cos(radians(latitude)) AS x_km,
         (station_latitude - latitude) * 111.1 AS y_km,
         arrival_time - ref_time AS t_obs
  FROM usable)
"""
)

LOCATED_PICKS_SQL = LOCATED_PICKS_CTE + "SELECT * FROM located"
USABLE_PICKS_SQL = LOCATED_PICKS_CTE + "SELECT * FROM usable"
PROJECTED_PICKS_SQL = LOCATED_PICKS_CTE + "SELECT * FROM projected"

UNKNOWN_STATION_PICKS_SQL = (
    "WITH picks AS ("
    + EXPLODED_PICKS_SQL
    + """)
SELECT station, count(*) AS n_picks, count(DISTINCT event_id) AS n_events
FROM picks p
WHERE NOT EXISTS (SELECT 1 FROM station_csv s WHERE s.station = p.station)
GROUP BY station
"""
)

HEADER_COUNT_MISMATCH_SQL = """
WITH c AS (
  SELECT event_id, n_stations, n_phases,
         CAST(coalesce(len(picks), 0) AS INTEGER) AS pick_count,
         CAST(coalesce((SELECT count(DISTINCT s.p.station) FROM (SELECT unnest(picks) AS p) s), 0)
              AS INTEGER) AS station_count
  FROM quake_catalog)
SELECT * FROM c
WHERE n_phases IS DISTINCT FROM pick_count OR n_stations IS DISTINCT FROM station_count
"""


def join_codes(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep (event_id, station) pairs whose code the station list holds (exact text)."""
    codes = stations.select("station")
    return pairs.join(codes, "station", "left_semi")
