"""How good locations are: methods compared over an archive, and stations whose clocks are off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions import geo
from tremorlake.functions.medians import medians
from tremorlake.operators import grid_search as gs
from tremorlake.operators import locate as loc
from tremorlake.operators import picks as pk
from tremorlake.operators.event_batches import deal_events
from tremorlake.plans import relocate as rl
from tremorlake.schemas import LOCATION_COLUMNS
from tremorlake.session import cut_lineage, fresh_dir
from tremorlake.sources import archive as ar

METHODS = (0, 1, 2)
#: Methods whose misfit is within this many seconds of the best one count as best too.
EQUAL_SECONDS = 0.001


def evaluate_methods(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per location method: how well it explains the P arrivals, and how far it moves events.

    Scored are events with a usable pick, an epicentre and an origin time. An event's misfit is
    the spread of its residuals (observed minus predicted arrival) around their mean. Returns
    method, n_events, mean_rms, median_rms, median_shift_km and n_best, the events for which no
    other method is better by more than EQUAL_SECONDS.
    """
    events = rl.archive_events(lines)
    located = pk.join_picks_stations(pk.explode_picks(events), stations)
    complete = located.where("latitude is not null and longitude is not null and ref_time is not null")
    found = [
        rl.locate_events(events, stations, m).select("event_id", F.struct("latitude", "longitude").alias(f"at{m}"))
        for m in METHODS[1:]
    ]
    centres = events.select("event_id", F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"), F.struct("latitude", "longitude").alias("at0"))
    places = reduce(lambda a, b: a.join(b, "event_id"), found, centres)
    x = lambda m: geo.east_km(F.col(f"at{m}.longitude"), F.col("lat0"), F.col("lon0"))
    y = lambda m: geo.north_km(F.col(f"at{m}.latitude"), F.col("lat0"))
    places = places.select("event_id", *[f(m).alias(f"{n}{m}") for m in METHODS for n, f in (("x", x), ("y", y))])

    picks = pk.project_local_km(pk.filter_p_picks(complete)).join(places, "event_id")
    residual = lambda m: F.col("t_obs") - F.hypot(F.col(f"x{m}") - F.col("x_km"), F.col(f"y{m}") - F.col("y_km")) / loc.VELOCITY_KM_S
    scores = picks.groupBy("event_id").agg(
        *[F.stddev_pop(residual(m)).alias(f"rms{m}") for m in METHODS],
        *[F.first(F.hypot(f"x{m}", f"y{m}")).alias(f"shift{m}") for m in METHODS],
    )
    best = F.least(*[f"rms{m}" for m in METHODS])
    each = [
        F.struct(F.lit(m).alias("method"), F.col(f"rms{m}").alias("rms"), F.col(f"shift{m}").alias("shift"), (F.col(f"rms{m}") - best <= EQUAL_SECONDS).alias("best"))
        for m in METHODS
    ]
    scores = cut_lineage(scores.select(F.inline(F.array(*each))))
    totals = scores.groupBy("method").agg(F.count("*").alias("n_events"), F.avg("rms").alias("mean_rms"), F.count_if("best").alias("n_best"))
    middle = medians(scores.select("method", F.explode(F.create_map(F.lit("rms"), "rms", F.lit("shift"), "shift")).alias("measure", "value")), ["method", "measure"])
    of = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("median")))
    middle = middle.groupBy("method").agg(of("rms").alias("median_rms"), of("shift").alias("median_shift_km"))
    return totals.join(middle, "method").select("method", "n_events", "mean_rms", "median_rms", "median_shift_km", "n_best")


def relocate_with_station_delays(lines: DataFrame, stations: DataFrame, out: str, rounds: int = 5) -> DataFrame:
    """Relocate by grid search while estimating how late each station reports.

    In each round events are located with arrivals lessened by their stations' delays, and each
    delay then grows by the mean residual that its station still has. Writes `out`/delays
    (station, delay in seconds) and `out`/locations; neither may exist. Without rounds this is
    the plain grid search.
    """
    spark = lines.sparkSession
    rl.refuse_existing(spark, f"{out}/locations")
    rl.refuse_existing(spark, f"{out}/delays")
    located = pk.join_picks_stations(pk.explode_picks(rl.archive_events(lines)), stations)
    # Dealt out by event once, for all rounds. Arrivals count from the origin time, so that small delays lose no digits.
    picks = cut_lineage(deal_events(loc.search_picks(located, "station")))
    grid = loc.Grid()

    def corrected(delays: DataFrame) -> DataFrame:
        """Broadcast, as a join that shuffles would scatter the picks of an event."""
        return picks.join(F.broadcast(delays), "station").withColumn("t", F.col("t") - F.col("delay")).drop("delay")

    def written(delays: DataFrame, folder: str) -> DataFrame:
        """Kept as files, so that Spark knows how small the table is when it joins it."""
        delays.write.parquet(folder)
        return spark.read.parquet(folder)

    delays = written(stations.select("station", F.lit(0.0).alias("delay")).distinct(), fresh_dir(spark, "delays"))
    for _ in range(rounds):
        usable = corrected(delays).where("x is not null and y is not null and t is not null").select("event_id", "station", "x", "y", "t")
        left = gs.station_lateness(usable, *grid.positions(), grid.velocity, dealt=True)
        grown = F.col("delay") + F.coalesce("mean_residual", F.lit(0.0))
        delays = written(delays.join(left, "station", "left").select("station", grown.alias("delay")), fresh_dir(spark, "delays"))
    delays = written(delays, f"{out}/delays")
    best = gs.best_nodes(corrected(delays).drop("station"), *grid.positions(), grid.velocity, "mean", dealt=True)
    loc.at_nodes(best, grid).select(*LOCATION_COLUMNS).write.parquet(f"{out}/locations")
    return spark.read.parquet(f"{out}/locations")


#: Wave speeds to compare, in km/s.
SPEEDS = tuple(5 + k / 4 for k in range(13))
#: Events need this many picks, so that three are left for three unknowns once one is left out.
LEAST_PICKS = 4


def usable_arrivals(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """The archive's usable P picks as rows (event_id, station, x, y, t)."""
    located = pk.join_picks_stations(pk.explode_picks(rl.archive_events(lines)), stations)
    picks = pk.project_local_km(pk.filter_p_picks(located)).toDF("event_id", "station", "x", "y", "t")
    return picks.where("x is not null and y is not null and t is not null")


def calibrate_wave_speed(lines: DataFrame, stations: DataFrame, speeds: tuple[float, ...] = SPEEDS) -> DataFrame:
    """How well each P wave speed explains the archive, every event at its best grid node.

    Returns speed, n_events, n_picks, rms (the root mean square residual in seconds) and best, which
    marks the speed with the least rms, the lower of equal ones. Empty without usable picks.
    """
    picks = usable_arrivals(lines, stations).drop("station")
    sums = gs.wave_speed_misfits(picks, *loc.Grid().positions(), list(speeds))
    rows = sums.select("speed", "n_events", "n_picks", F.sqrt(F.col("misfit") / F.col("n_picks")).alias("rms"))
    # One row per speed, so the window over all of them is small.
    return rows.withColumn("best", F.row_number().over(Window.orderBy("rms", "speed")) == 1)


def relocation_stability(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each event's grid location moves when one of its arrivals is left out.

    Returns event_id, n_picks, max_shift_km, mean_shift_km and the station whose pick moves the
    location most, for events with at least LEAST_PICKS usable picks.
    """
    grid = loc.Grid()
    return gs.shifts_without_each_pick(usable_arrivals(lines, stations), *grid.positions(), grid.velocity, LEAST_PICKS)


# DuckDB statement for evaluate_methods over the archive_docs and station_csv tables.
EVALUATED_METHODS_SQL = f"""
WITH quake_catalog AS ({ar.DEDUPED_EVENTS_SQL}), {pk.LOCATED_PICKS_CTE.strip().removeprefix("WITH ")},
placed AS (
  SELECT l.event_id, l.method,
         (l.longitude - c.longitude) * 111.1 * cos(radians(c.latitude)) AS x,
         (l.latitude - c.latitude) * 111.1 AS y
  FROM ({rl.RELOCATED_ALL_METHODS_SQL}) l JOIN quake_catalog c USING (event_id)
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.ref_time IS NOT NULL),
scored AS (
  SELECT event_id, method, stddev_pop(t_obs - sqrt((x - x_km) ** 2 + (y - y_km) ** 2) / 6) AS rms,
         any_value(sqrt(x * x + y * y)) AS shift
  FROM placed JOIN projected USING (event_id) GROUP BY event_id, method),
compared AS (SELECT *, rms - min(rms) OVER (PARTITION BY event_id) <= {EQUAL_SECONDS} AS best FROM scored)
SELECT method, count(*) AS n_events, avg(rms) AS mean_rms, median(rms) AS median_rms,
       median(shift) AS median_shift_km, count(*) FILTER (best) AS n_best
FROM compared GROUP BY method
"""

_ARCHIVE_ARRIVALS_SQL = f"""
WITH quake_catalog AS ({ar.DEDUPED_EVENTS_SQL}), {pk.LOCATED_PICKS_CTE.strip().removeprefix("WITH ")},
arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY event_id) AS pick, count(*) OVER (PARTITION BY event_id) AS n
  FROM projected WHERE x_km IS NOT NULL AND y_km IS NOT NULL AND t_obs IS NOT NULL),
nodes AS (SELECT range AS node, range % 21 - 10 AS gx, range // 21 - 10 AS gy FROM range(441))
"""

WAVE_SPEEDS_SQL = _ARCHIVE_ARRIVALS_SQL + """,
fits AS (
  SELECT speed, event_id, count(*) AS n, var_pop(t_obs - sqrt((gx - x_km) ** 2 + (gy - y_km) ** 2) / speed) * count(*) AS misfit
  FROM arrivals, nodes, (SELECT 5 + range / 4 AS speed FROM range(13)) GROUP BY speed, event_id, node),
speeds AS (
  SELECT speed, count(*) AS n_events, sum(n) AS n_picks, sqrt(sum(misfit) / sum(n)) AS rms
  FROM (SELECT speed, event_id, any_value(n) AS n, min(misfit) AS misfit FROM fits GROUP BY speed, event_id) GROUP BY speed)
SELECT speed, n_events, CAST(n_picks AS BIGINT) AS n_picks, rms, row_number() OVER (ORDER BY rms, speed) = 1 AS best FROM speeds
"""

STABILITY_SQL = _ARCHIVE_ARRIVALS_SQL + """,
fits AS (
  SELECT p.event_id, left_out, node, gx, gy,
         floor(var_pop(t_obs - sqrt((gx - x_km) ** 2 + (gy - y_km) ** 2) / 6) * count(*) * 1e6 + 0.499) AS misfit
  FROM arrivals p, nodes, LATERAL (SELECT range AS left_out FROM range(p.n + 1)) WHERE n >= 4 AND left_out <> pick
  GROUP BY p.event_id, left_out, node, gx, gy),
best AS (SELECT event_id, left_out, arg_min([gx, gy], [misfit, node]) AS place FROM fits GROUP BY event_id, left_out),
moved AS (
  SELECT a.event_id, n, station, sqrt((b.place[1] - w.place[1]) ** 2 + (b.place[2] - w.place[2]) ** 2) AS shift
  FROM arrivals a JOIN best b ON a.event_id = b.event_id AND a.pick = b.left_out JOIN best w ON a.event_id = w.event_id AND w.left_out = 0)
SELECT event_id, any_value(n) AS n_picks, max(shift) AS max_shift_km, avg(shift) AS mean_shift_km,
       first(station ORDER BY shift DESC, station) AS station
FROM moved GROUP BY event_id
"""
