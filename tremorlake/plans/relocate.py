"""The relocation job: archive documents and stations in, one location table out.

validate method -> parse archive (declared schema) -> quarantine unreadable lines
-> one document per event -> explode, join stations -> locate -> write a new table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.operators import grid_search as gs
from tremorlake.operators import locate as loc
from tremorlake.operators import picks as pk
from tremorlake.schemas import LOCATION_COLUMNS
from tremorlake.session import fresh_dir
from tremorlake.sources import archive as ar
from tremorlake.sources import files


def archive_events(lines: DataFrame, quarantine: str | None = None, columns: Sequence[str] | None = pk.LOCATING_COLUMNS) -> DataFrame:
    """One typed event per id from archive lines, by the dedupe rule, with the columns that locators use.

    Events are kept under the checkpoint folder, so using them again costs no parsing; see read_once.
    """
    return ar.read_once(lines, fresh_dir(lines.sparkSession, "archive_events"), quarantine, columns)


def locate_events(events: DataFrame, stations: DataFrame, method: int, origin: str = "mean") -> DataFrame:
    """Locations of `events` by method 0, 1 or 2."""
    return loc.locate(method, events, lambda: pk.join_picks_stations(pk.explode_picks(events), stations), origin)


def refuse_existing(spark, table: str) -> None:
    """Raise if a location table is already there."""
    if files.exists(spark, table):
        raise FileExistsError(f"location table already exists: {table}")


def relocate(lines: DataFrame, stations: DataFrame, method: int, table: str, quarantine: str | None = None, origin: str = "mean") -> DataFrame:
    """Relocate every archive event and write a new location table at `table`.

    The method is checked before anything is read, and an existing table is an
    error that leaves it untouched. Unreadable lines go to `quarantine`.
    """
    loc.check_method(method)
    spark = lines.sparkSession
    refuse_existing(spark, table)
    out = locate_events(archive_events(lines, quarantine), stations, method, origin).select(*LOCATION_COLUMNS)
    out.write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


#: Depths of the search in three dimensions, in km.
DEPTHS = tuple(range(0, 61, 3))
DEFAULT_UNCERTAINTY = 0.3


def arrivals_in_depth(events: DataFrame, stations: DataFrame) -> DataFrame:
    """P and S picks with complete coordinates and times, as the search in three dimensions takes them."""
    side = stations.select("station", "station_latitude", "station_longitude", "station_depth")
    picks = pk.explode_picks(events).where(F.col("phase").isin("P", "S")).join(side, "station")
    lat0, lon0 = F.col("latitude"), F.col("longitude")
    rows = picks.select(
        "event_id",
        lat0.alias("lat0"),
        lon0.alias("lon0"),
        geo.east_km(F.col("station_longitude"), lat0, lon0).alias("x"),
        geo.north_km(F.col("station_latitude"), lat0).alias("y"),
        F.coalesce("station_depth", F.lit(0.0)).alias("z"),
        (F.col("arrival_time") - F.col("ref_time")).alias("t"),
        (F.col("phase") == "S").alias("is_s"),
        F.when(F.col("uncertainty") > 0, F.col("uncertainty")).otherwise(DEFAULT_UNCERTAINTY).alias("uncertainty"),
    )
    return rows.where("x is not null and y is not null and t is not null")


def relocate_with_depth(lines: DataFrame, stations: DataFrame, table: str, quarantine: str, least_picks: int = 4) -> DataFrame:
    """Method 3: find each archive event's place and depth from P and S arrivals, weighted by their uncertainty.

    Events with at least `least_picks` usable picks get a row: event_id, latitude, longitude, depth
    (km), n_picks, rms (weighted, in seconds) and method. Writes a new table at `table`, and
    unreadable lines to `quarantine`.
    """
    spark, grid, depths = lines.sparkSession, loc.Grid(), np.array(DEPTHS, float)
    refuse_existing(spark, table)
    found = gs.best_nodes_in_depth(arrivals_in_depth(archive_events(lines, quarantine, pk.EXPLODED_COLUMNS), stations), *grid.positions(), depths, grid.velocity, least_picks)
    node = F.col("node") % grid.n_nodes
    located = found.select(
        "event_id",
        geo.lat_from_north(grid.gy(node).cast("double"), F.col("lat0")).alias("latitude"),
        geo.lon_from_east(grid.gx(node).cast("double"), F.col("lat0"), F.col("lon0")).alias("longitude"),
        F.get(F.array(*map(F.lit, depths.tolist())), F.floor(F.col("node") / grid.n_nodes).cast("int")).alias("depth"),
        "n_picks",
        "rms",
        F.lit(3).cast("int").alias("method"),
    )
    located.write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def relocate_all_methods(lines: DataFrame, stations: DataFrame, tables: dict[int, str], quarantine: str | None = None, origin: str = "mean") -> DataFrame:
    """Relocate with methods 0, 1 and 2 in one run, one new table per method.

    The events are kept once in the shared checkpoint folder, so the archive is
    parsed once for all three methods.
    """
    for m in tables:
        loc.check_method(m)
    if sorted(tables) != [0, 1, 2]:
        raise ValueError("tables must name one table for each of methods 0, 1 and 2")
    spark = lines.sparkSession
    for t in tables.values():
        refuse_existing(spark, t)
    events = archive_events(lines, quarantine)
    result = None
    for m in (0, 1, 2):
        locate_events(events, stations, m, origin).select(*LOCATION_COLUMNS).write.mode("errorifexists").parquet(tables[m])
        back = spark.read.parquet(tables[m])
        result = back if result is None else result.unionByName(back)
    return result


def relocate_new_months(lines: DataFrame, stations: DataFrame, method: int, table: str, origin: str = "mean") -> DataFrame:
    """Locate only archive months that the output table lacks, and add them whole.

    The table is partitioned by batch_month. Months already present are found
    from its folder names (no data read). New months are written to a staging
    folder and each month folder is then moved in with one rename, so a stop at
    any point leaves every month either complete or absent, and a rerun
    neither loses nor repeats rows.
    """
    loc.check_method(method)
    spark = lines.sparkSession
    table = table.rstrip("/")
    done = [d[len("batch_month="):] for d in files.list_dirs(spark, table) if d.startswith("batch_month=")]
    events = archive_events(lines).withColumn("batch_month", ar.month_of_path(F.col("path")))
    todo = events.where(~F.col("batch_month").isin(done)) if done else events
    months = todo.select("event_id", "batch_month")
    located = locate_events(todo.drop("batch_month"), stations, method, origin)
    out = located.join(months, "event_id", "inner").select(*LOCATION_COLUMNS, "batch_month")
    staging = f"{table}/_staging-{uuid.uuid4().hex[:12]}"
    out.write.partitionBy("batch_month").parquet(staging)
    for d in files.list_dirs(spark, staging):
        if d.startswith("batch_month="):
            files.rename(spark, f"{staging}/{d}", f"{table}/{d}")
    files.remove_own(spark, staging)
    return spark.read.parquet(table).select(*LOCATION_COLUMNS)


def relocated_sql(method: int) -> str:
    """DuckDB statement for relocate's rows over the archive_docs and station_csv tables."""
    from tremorlake.operators import locate as L

    dedupe = ar.DEDUPED_EVENTS_SQL
    body = {0: L.CATALOG_LOCATIONS_SQL, 1: L.CENTROID_LOCATIONS_SQL, 2: L.GRID_LOCATIONS_SQL}[method].strip()
    if body.startswith("WITH "):
        return f"WITH quake_catalog AS ({dedupe}), " + body[len("WITH "):]
    return f"WITH quake_catalog AS ({dedupe}) " + body


RELOCATED_SQL = relocated_sql(2)
RELOCATED_ALL_METHODS_SQL = " UNION ALL ".join(f"SELECT * FROM ({relocated_sql(m)})" for m in (0, 1, 2))

DEPTH_LOCATIONS_SQL = f"""
WITH quake_catalog AS ({ar.DEDUPED_EVENTS_SQL}),
picks AS (SELECT event_id, latitude, longitude, ref_time, unnest(picks) AS p FROM quake_catalog), {pk.TYPED_STATIONS_CTE},
arrivals AS (
  SELECT event_id, latitude, longitude, coalesce(station_depth, 0) AS z,
         (station_longitude - longitude) * 111.1 * cos(radians(latitude)) AS x, (station_latitude - latitude) * 111.1 AS y,
         p.arrival_time - ref_time AS t, CASE p.phase WHEN 'P' THEN 6 ELSE 6 / sqrt(3) END AS v,
         1 / CASE WHEN p.uncertainty > 0 THEN p.uncertainty ELSE 0.3 END ** 2 AS w
  FROM picks JOIN stations ON p.station = stations.station WHERE p.phase IN ('P', 'S')),
fits AS (
  SELECT event_id, node, any_value(latitude) AS lat0, any_value(longitude) AS lon0, count(*) AS n_picks, sum(w) AS total,
         sum(w * r * r) - sum(w * r) ** 2 / sum(w) AS misfit
  FROM (SELECT *, t - sqrt((node % 21 - 10 - x) ** 2 + (node % 441 // 21 - 10 - y) ** 2 + (3 * (node // 441) - z) ** 2) / v AS r
        FROM arrivals, (SELECT range AS node FROM range(441 * 21)) WHERE x IS NOT NULL AND y IS NOT NULL AND t IS NOT NULL)
  GROUP BY event_id, node HAVING count(*) >= 4)
SELECT event_id, lat0 + (node % 441 // 21 - 10) / 111.1 AS latitude, lon0 + (node % 21 - 10) / (111.1 * cos(radians(lat0))) AS longitude,
       CAST(3 * (node // 441) AS DOUBLE) AS depth, n_picks, sqrt(greatest(misfit, 0) / total) AS rms, CAST(3 AS INTEGER) AS method
FROM fits QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY floor(misfit * 1e6 + 0.499), node) = 1
"""
