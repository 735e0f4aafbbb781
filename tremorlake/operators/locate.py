"""Location methods. Every locator returns (event_id, latitude, longitude, method).

Method 0 reports the catalog epicentre, method 1 the mean position of the stations
that recorded the event, and method 2 the node of a 1 km travel-time grid around
the epicentre that best fits the P arrivals.

Grid search plan: located picks are hash-partitioned by event_id once, as one small row
each. Tasks then work on arrays of many events at a time (see grid_search), so neither the
shuffle nor a hash table ever holds a row per node.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.operators import grid_search as gs
from tremorlake.operators.event_batches import apply_per_event, summarise_per_event
from tremorlake.operators.picks import filter_p_picks, project_local_km, usable_pick
from tremorlake.schemas import LOCATION

# Grid defaults: +-10 km in 1 km steps (21 x 21 = 441 nodes), uniform 6 km/s.
HALF_WIDTH_KM = 10
STEP_KM = 1
VELOCITY_KM_S = 6.0
ORIGINS = ("mean", "sum")


def locate_catalog(events: DataFrame) -> DataFrame:
    """Method 0: the catalog epicentre, for every event, with or without picks."""
    return events.select("event_id", "latitude", "longitude", F.lit(0).cast("int").alias("method"))


def locate_centroid(located: DataFrame) -> DataFrame:
    """Method 1: mean station coordinates over all located picks of an event.

    A station with a P and an S pick counts twice; each mean skips its own nulls.
    One hash aggregate with map-side partial sums, so a hot event costs no more
    than its share of rows.
    """
    return located.groupBy("event_id").agg(
        F.avg("station_latitude").alias("latitude"),
        F.avg("station_longitude").alias("longitude"),
        F.lit(1).cast("int").alias("method"),
    )


class Grid:
    """A square search grid centred on the epicentre; node 0 is the south-west corner
    and x varies fastest."""

    def __init__(self, half_width_km: int = HALF_WIDTH_KM, step_km: int = STEP_KM, velocity: float = VELOCITY_KM_S):
        self.half_width = half_width_km
        self.step = step_km
        self.velocity = float(velocity)
        self.side = int(round(2 * half_width_km / step_km)) + 1
        self.n_nodes = self.side * self.side

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Km east and north of the epicentre, by node."""
        node = np.arange(self.n_nodes)
        return (node % self.side) * self.step - self.half_width, node // self.side * self.step - self.half_width

    def nodes(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.n_nodes - 1))

    def gx(self, node: Column) -> Column:
        return (node % self.side) * self.step - self.half_width

    def gy(self, node: Column) -> Column:
        return F.floor(node / self.side).cast("int") * self.step - self.half_width

    def travel_time(self, node: Column, x: Column, y: Column) -> Column:
        return self.distance(node, x, y) / F.lit(self.velocity)

    def distance(self, node: Column, x: Column, y: Column) -> Column:
        dx, dy = self.gx(node) - x, self.gy(node) - y
        return F.sqrt(dx * dx + dy * dy)


def grid_travel_times(projected: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Every usable pick paired with every grid node: distance and predicted travel time.

    The pairing is a generator over a fixed node sequence, not a join.
    """
    node = F.col("node")
    return (
        projected.select("event_id", "station", "x_km", "y_km", F.explode(grid.nodes()).alias("node"))
        .select(
            "event_id",
            "station",
            node.cast("int").alias("node"),
            grid.gx(node).cast("int").alias("gx"),
            grid.gy(node).cast("int").alias("gy"),
            grid.distance(node, F.col("x_km"), F.col("y_km")).alias("distance_km"),
        )
        .withColumn("travel_time", F.col("distance_km") / F.lit(grid.velocity))
    )


def _check_origin(origin: str) -> None:
    if origin not in ORIGINS:
        raise ValueError(f"origin must be one of {ORIGINS}, not {origin!r}")


def search_picks(located: DataFrame, *more: str) -> DataFrame:
    """Located picks as the array searches take them: event_id, lat0, lon0, x, y and t, the last
    three null for picks that the grid cannot use. Such picks still mark their event. `more` names
    further columns to keep."""
    lat0, lon0, ok = F.col("latitude"), F.col("longitude"), usable_pick()
    return located.select(
        "event_id",
        *more,
        lat0.alias("lat0"),
        lon0.alias("lon0"),
        F.when(ok, geo.east_km(F.col("station_longitude"), lat0, lon0)).alias("x"),
        F.when(ok, geo.north_km(F.col("station_latitude"), lat0)).alias("y"),
        F.when(ok, F.col("arrival_time") - F.col("ref_time")).alias("t"),
    )


def grid_misfit(located: DataFrame, origin: str = "mean", grid: Grid = Grid()) -> DataFrame:
    """Origin shift and squared misfit per event and node, for events with a usable pick."""
    _check_origin(origin)
    usable = search_picks(located).where("x is not null and y is not null and t is not null").drop("lat0", "lon0")
    return gs.node_misfits(usable, *grid.positions(), grid.velocity, origin)


def best_nodes(located: DataFrame, origin: str = "mean", grid: Grid = Grid()) -> DataFrame:
    """Per event the node of least quantised misfit, ties to the lowest node, and its usable picks n."""
    _check_origin(origin)
    return gs.best_nodes(search_picks(located), *grid.positions(), grid.velocity, origin)


def locate_grid(located: DataFrame, origin: str = "mean", grid: Grid = Grid(), min_picks: int = 0) -> DataFrame:
    """Method 2: the grid node of least quantised misfit, ties to the lowest node.

    Events with no usable pick take node 0. `min_picks` > 0 drops events with fewer
    usable picks instead.
    """
    return at_nodes(best_nodes(located, origin, grid).where(F.col("n") >= min_picks), grid)


def at_nodes(best: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Locations of events at their best nodes."""
    node, lat0, lon0 = F.col("node"), F.col("lat0"), F.col("lon0")
    return best.select(
        "event_id",
        geo.lat_from_north(grid.gy(node).cast("double"), lat0).alias("latitude"),
        geo.lon_from_east(grid.gx(node).cast("double"), lat0, lon0).alias("longitude"),
        F.lit(2).cast("int").alias("method"),
    )


def station_residuals(located: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Mean and spread of each station's P residuals at the nodes that locate_grid chooses.

    A residual is how much later than predicted a pick arrived, after the event's mean origin
    shift. A station whose mean is far from 0 is probably miscalibrated. Repeated picks count.
    """
    picks = project_local_km(filter_p_picks(located))
    node = F.col("node")
    late = F.col("t_obs") - grid.travel_time(node, F.col("x_km"), F.col("y_km"))
    late = picks.join(best_nodes(located, grid=grid).select("event_id", "node"), "event_id").select("event_id", "station", late.alias("r"))
    shift = F.avg("r").over(Window.partitionBy("event_id"))
    residual = late.select("station", (F.col("r") - shift).alias("residual"))
    return residual.groupBy("station").agg(
        F.count("*").alias("n_picks"), F.avg("residual").alias("mean_residual"), F.stddev_pop("residual").alias("spread")
    )


def grid_origin_shift_compare(located: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Per event the nodes chosen with the mean and with the summed origin shift, and how far apart they are."""
    nodes = [best_nodes(located, o, grid).select("event_id", F.col("node").alias(f"node_{o}")) for o in ORIGINS]
    apart = [grid.gx(F.col("node_mean")) - grid.gx(F.col("node_sum")), grid.gy(F.col("node_mean")) - grid.gy(F.col("node_sum"))]
    return nodes[0].join(nodes[1], "event_id").withColumn("distance_km", F.sqrt(sum((d * d for d in apart[1:]), apart[0] * apart[0]).cast("double")))


# ---------------------------------------------------------------------------
# Per-event user functions


def locate_custom(located: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Run a researcher's pandas function on each event's located picks.

    `fn` receives one event's rows as a pandas DataFrame and returns rows of
    event_id, latitude, longitude and method in any column order; results are
    matched by column name. Spark hands many events at a time to a Python worker.
    """
    return apply_per_event(located, fn, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOCATION))


def mean_position(station_longitude: np.ndarray, station_latitude: np.ndarray) -> dict[str, float]:
    """Method 1 as a function of one event's arrays (mean station position, nulls skipped).
    Returns longitude before latitude, as some user code does."""
    known = [v[v == v] for v in (station_longitude, station_latitude)]
    mean = [v.sum() / len(v) if len(v) else None for v in known]
    return {"longitude": mean[0], "latitude": mean[1]}


def grid_search_pandas(pdf: pd.DataFrame, origin: str = "mean", grid: Grid = Grid()) -> pd.DataFrame:
    """Method 2 as a per-event NumPy function, for use with locate_custom."""
    _check_origin(origin)
    lat0 = float(pdf["latitude"].iloc[0])
    lon0 = float(pdf["longitude"].iloc[0])
    ok = (
        (pdf["phase"] == "P")
        & pdf["station_latitude"].notna()
        & pdf["station_longitude"].notna()
        & pdf["arrival_time"].notna()
    ).to_numpy()
    use = pdf[ok]
    x = ((use["station_longitude"] - lon0) * geo.KM_PER_DEGREE * np.cos(np.radians(lat0))).to_numpy()
    y = ((use["station_latitude"] - lat0) * geo.KM_PER_DEGREE).to_numpy()
    t = (use["arrival_time"] - use["ref_time"]).to_numpy()
    node = np.arange(grid.n_nodes)
    gx = (node % grid.side) * grid.step - grid.half_width
    gy = (node // grid.side) * grid.step - grid.half_width
    n = len(t)
    if n == 0:
        best = 0
    else:
        dist = np.sqrt((gx[:, None] - x[None, :]) ** 2 + (gy[:, None] - y[None, :]) ** 2)
        r = t[None, :] - dist / grid.velocity
        s1 = r.sum(axis=1)
        s2 = (r * r).sum(axis=1)
        misfit = s2 - s1 * s1 / n if origin == "mean" else s2 + (n - 2) * s1 * s1
        best = int(np.argmin(gs.quantised(misfit)))  # first minimum, i.e. the lowest node
    return pd.DataFrame(
        {
            "method": [2],
            "event_id": [int(pdf["event_id"].iloc[0])],
            "latitude": [lat0 + gy[best] / geo.KM_PER_DEGREE],
            "longitude": [lon0 + gx[best] / (geo.KM_PER_DEGREE * np.cos(np.radians(lat0)))],
        }
    )


def locate_centroid_per_event(located: DataFrame) -> DataFrame:
    """Method 1 through a per-event user function, to compare with the native aggregate."""
    found = summarise_per_event(located, ["station_longitude", "station_latitude"], mean_position, ["latitude", "longitude"])
    return found.withColumn("method", F.lit(1).cast("int"))


def locate(method: int, events: DataFrame, located: Callable[[], DataFrame], origin: str = "mean") -> DataFrame:
    """Dispatch on the method number: 0 catalog, 1 centroid, 2 grid search."""
    check_method(method)
    if method == 0:
        return locate_catalog(events)
    if method == 1:
        return locate_centroid(located())
    return locate_grid(located(), origin=origin)


def check_method(method) -> None:
    if method not in (0, 1, 2) or isinstance(method, bool):
        raise ValueError(f"unknown location method {method!r}; expected 0, 1 or 2")


# DuckDB statements over the quake_catalog and station_csv tables, used as
# independent checks of the locators above.
def _grid_sql(misfit_expr: str) -> str:
    from tremorlake.operators.picks import LOCATED_PICKS_CTE

    return (
        LOCATED_PICKS_CTE
        + f""",
nodes AS (SELECT CAST(range AS INTEGER) AS node, CAST(range % 21 - 10 AS INTEGER) AS gx,
                 CAST(range // 21 - 10 AS INTEGER) AS gy FROM range(441)),
resid AS (
  SELECT p.event_id, n.node, n.gx, n.gy,
         p.t_obs - sqrt(power(n.gx - p.x_km, 2) + power(n.gy - p.y_km, 2)) / 6.0 AS r
  FROM projected p CROSS JOIN nodes n),
sums AS (
  SELECT event_id, node, gx, gy, count(*) AS n, sum(r) AS s1, sum(r * r) AS s2
  FROM resid GROUP BY event_id, node, gx, gy),
misfits AS (
  SELECT event_id, node, gx, gy, n AS n_picks, s1, s2, {misfit_expr} AS misfit FROM sums),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY floor(misfit * 1e6 + 0.499), node) AS rk
  FROM misfits),
events AS (SELECT DISTINCT event_id, latitude, longitude FROM located)
"""
    )


_MEAN = "s2 - s1 * s1 / n"
_SUM = "s2 + (n - 2) * s1 * s1"

_GRID_WINNER_SELECT = """
SELECT e.event_id,
       e.latitude + coalesce(b.gy, -10) / 111.1 AS latitude,
       e.longitude + coalesce(b.gx, -10) / (111.1 * cos(radians(e.latitude))) AS longitude,
       CAST(2 AS INTEGER) AS method
FROM events e LEFT JOIN (SELECT * FROM ranked WHERE rk = 1) b ON e.event_id = b.event_id
"""

GRID_LOCATIONS_SQL = _grid_sql(_MEAN) + _GRID_WINNER_SELECT
GRID_SUM_LOCATIONS_SQL = _grid_sql(_SUM) + _GRID_WINNER_SELECT

GRID_MISFIT_SQL = (
    _grid_sql(_MEAN)
    + """
SELECT event_id, node, gx, gy, n_picks, s1 / n_picks AS origin_shift, misfit FROM misfits
"""
)

GRID_TRAVEL_TIMES_SQL = (
    _grid_sql(_MEAN)
    + """
SELECT p.event_id, p.station, n.node, n.gx, n.gy,
       sqrt(power(n.gx - p.x_km, 2) + power(n.gy - p.y_km, 2)) AS distance_km,
       sqrt(power(n.gx - p.x_km, 2) + power(n.gy - p.y_km, 2)) / 6.0 AS travel_time
FROM projected p CROSS JOIN nodes n
"""
)

CATALOG_LOCATIONS_SQL = """
SELECT event_id, latitude, longitude, CAST(0 AS INTEGER) AS method FROM quake_catalog
"""


def _centroid_sql() -> str:
    from tremorlake.operators.picks import LOCATED_PICKS_CTE

    return (
        LOCATED_PICKS_CTE
        + """
SELECT event_id, avg(station_latitude) AS latitude, avg(station_longitude) AS longitude,
       CAST(1 AS INTEGER) AS method
FROM located GROUP BY event_id
"""
    )


CENTROID_LOCATIONS_SQL = _centroid_sql()
