"""Jobs over a folder of input tables: the catalog, the station list and the located picks.

Each job takes a session and the folder holding the tables (`<name>.parquet`) and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import augment as ag
from tremorlake.operators import locate as loc
from tremorlake.operators import picks as pk
from tremorlake.operators import reports as rp
from tremorlake.session import fresh_dir
from tremorlake.sources.stations import duplicate_station_codes as _duplicate_codes
from tremorlake.sources.stations import typed_stations
from tremorlake.sources.tables import read_table


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_catalog")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_stations(read_table(spark, tables_dir, "station_csv"))


def located_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pk.join_picks_stations(pk.explode_picks(catalog(spark, tables_dir)), stations(spark, tables_dir))


def scan_stations_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station list with named, numeric columns."""
    return stations(spark, tables_dir)


def duplicate_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes listed more than once."""
    return _duplicate_codes(read_table(spark, tables_dir, "station_csv"))


def explode_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pick of every catalog event."""
    return pk.explode_picks(catalog(spark, tables_dir))


def join_picks_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks with their station coordinates."""
    return located_picks(spark, tables_dir)


def filter_p_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located picks usable by the grid search."""
    return pk.filter_p_picks(located_picks(spark, tables_dir))


def project_local_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable picks in km around their epicentre, with arrival relative to origin."""
    return pk.project_local_km(pk.filter_p_picks(located_picks(spark, tables_dir)))


def unknown_station_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks lost to station codes missing from the station list."""
    return pk.unknown_station_picks(pk.explode_picks(catalog(spark, tables_dir)), stations(spark, tables_dir))


def header_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog events whose header counts disagree with their picks."""
    return pk.header_count_mismatch(catalog(spark, tables_dir))


def locate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 0 over the catalog."""
    return loc.locate_catalog(catalog(spark, tables_dir))


def locate_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 1 over the catalog, as one native aggregate."""
    return loc.locate_centroid(located_picks(spark, tables_dir))


def locate_centroid_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 1 over the catalog through a per-event pandas function."""
    return loc.locate_centroid_per_event(located_picks(spark, tables_dir))


def grid_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable pick against every grid node."""
    return loc.grid_travel_times(project_local_km(spark, tables_dir))


def grid_misfit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin shift and misfit per event and node."""
    return loc.grid_misfit(located_picks(spark, tables_dir))


def locate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 2 over the catalog, origin shift by the mean residual."""
    return loc.locate_grid(located_picks(spark, tables_dir), origin="mean")


def locate_grid_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 2 with the origin shift taken as the residual sum."""
    return loc.locate_grid(located_picks(spark, tables_dir), origin="sum")


def locate_grid_min_picks(spark: SparkSession, tables_dir: str, min_picks: int = 3) -> DataFrame:
    """Method 2 without events that have fewer than `min_picks` usable picks."""
    return loc.locate_grid(located_picks(spark, tables_dir), min_picks=min_picks)


def station_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of each station's P residuals, to find miscalibrated stations."""
    return loc.station_residuals(located_picks(spark, tables_dir))


def grid_origin_shift_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How method 2's node changes with the summed instead of the mean origin shift."""
    return loc.grid_origin_shift_compare(located_picks(spark, tables_dir))


def locate_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method 2 through a per-event pandas grid search handed to locate_custom."""
    return loc.locate_custom(located_picks(spark, tables_dir), loc.grid_search_pandas)


# ---------------------------------------------------------------------------
# Station usage reports


def station_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct events per station over the located picks."""
    return rp.station_event_counts(located_picks(spark, tables_dir))


def approx_station_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct events per station."""
    return rp.approx_station_event_counts(located_picks(spark, tables_dir))


def usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.station_usage(stations(spark, tables_dir), rp.station_event_counts(located_picks(spark, tables_dir)))


def station_usage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the station usage table and return it as written."""
    out = out or fresh_dir(spark, "station_usage")
    usage(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def least_used_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five least used stations."""
    return rp.least_used_stations(usage(spark, tables_dir))


def most_used_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most used stations."""
    return rp.most_used_stations(usage(spark, tables_dir))


def station_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map centre and padded box of the used stations."""
    return rp.station_extent(usage(spark, tables_dir))


def map_layers(spark: SparkSession, tables_dir: str, period: int = 250) -> DataFrame:
    """Map layers of one dashboard period: used stations and sampled locations."""
    return rp.map_layers(usage(spark, tables_dir), read_table(spark, tables_dir, "location_rows"), period=period)


# ---------------------------------------------------------------------------
# Stored location tables


def locations_for_batch(spark: SparkSession, tables_dir: str, batch: int = 19820201, method: int = 0, inclusive_end: bool = False) -> DataFrame:
    """One method's stored locations of one batch."""
    return rp.locations_for_batch(read_table(spark, tables_dir, "location_rows"), batch, method, inclusive_end)


def locations_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored locations with their dashboard period and label."""
    return rp.locations_by_period(spark, read_table(spark, tables_dir, "location_rows"))


def sample_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-size 3% sample of each method's locations per batch."""
    return rp.sample_locations(read_table(spark, tables_dir, "location_rows"))


def relocation_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far methods 1 and 2 moved each event from method 0."""
    return rp.relocation_shift(read_table(spark, tables_dir, "location_rows"))


# ---------------------------------------------------------------------------
# Catalog augmentation


def drop_one_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop one repeatably random pick per catalog event (batch 19800101, seed 42)."""
    return ag.drop_one_pick(catalog(spark, tables_dir))


def jitter_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian arrival noise on every Phase pick (batch 19800101, seed 42)."""
    return ag.jitter_arrivals(catalog(spark, tables_dir))


def rekey_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids rekeyed into batch 19800101."""
    return ag.rekey_events(catalog(spark, tables_dir))


def replicate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120 perturbed copies of the catalog, one per batch day of 1980."""
    return ag.replicate_catalog(catalog(spark, tables_dir))
