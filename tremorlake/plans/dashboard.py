"""Everything the relocation dashboard shows, prepared from an archive in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators import reports as rp
from tremorlake.plans import relocate as rl
from tremorlake.schemas import LOCATION_COLUMNS
from tremorlake.session import cut_lineage

METHODS = (0, 1, 2)


def publish_dashboard(lines: DataFrame, stations: DataFrame, out: str, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """Relocate an archive by all methods and write the data of every view under `out`.

    `out`/locations has one row per location that belongs to a period: period, label, event_id,
    method, latitude, longitude and on_map, which marks each method's and batch's exact sample.
    `out` also gets station_usage, station_extent, least_used_stations, most_used_stations and
    quarantine, the unreadable lines. A rerun replaces them all. Returns the locations as written.
    """
    spark = lines.sparkSession
    events = rl.archive_events(lines, f"{out}/quarantine")
    by_method = [rl.locate_events(events, stations, m).select(*LOCATION_COLUMNS) for m in METHODS]
    locations = cut_lineage(by_method[0].unionByName(by_method[1]).unionByName(by_method[2]))
    # An event has one location per method, so the sample is told by these two.
    on_map = rp.sample_locations(locations, fraction, seed).select("method", "event_id", F.lit(True).alias("on_map"))
    rows = rp.locations_by_period(spark, locations).join(on_map, ["method", "event_id"], "left")
    rows = rows.select("period", "label", "event_id", "method", "latitude", "longitude", F.coalesce("on_map", F.lit(False)).alias("on_map"))
    replace(rows, f"{out}/locations")

    replace(rp.station_usage(stations, rp.codes_event_counts(events)), f"{out}/station_usage")
    usage = spark.read.parquet(f"{out}/station_usage")
    for view in (rp.station_extent, rp.least_used_stations, rp.most_used_stations):
        replace(view(usage), f"{out}/{view.__name__}")
    return spark.read.parquet(f"{out}/locations")


def replace(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").parquet(path)


_SAMPLED_SQL = rp.SAMPLE_LOCATIONS_SQL.replace("location_rows", "located_all")

# DuckDB statement for the locations of publish_dashboard over the archive_docs and station_csv tables.
DASHBOARD_LOCATIONS_SQL = f"""
WITH located_all AS MATERIALIZED ({rl.RELOCATED_ALL_METHODS_SQL}),
shown AS ({_SAMPLED_SQL}),
periods AS ({rp.LOCATIONS_BY_PERIOD_SQL.replace("location_rows", "located_all")})
SELECT period, label, event_id, method, latitude, longitude,
       EXISTS (SELECT 1 FROM shown s WHERE s.event_id = p.event_id AND s.method = p.method) AS on_map
FROM periods p
"""
