"""Jobs over the archive table (archive_docs) and the catalog that write files.

Each job takes a session and the folder of input tables; jobs that write put
their output in a new folder under the session's checkpoint folder unless given
one, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import augment as ag
from tremorlake.operators import reports as rp
from tremorlake.plans import dashboard, quality
from tremorlake.plans import relocate as rl
from tremorlake.schemas import EVENT_COLUMNS
from tremorlake.session import fresh_dir
from tremorlake.sources import archive as ar
from tremorlake.sources import events_json as ej
from tremorlake.sources import files
from tremorlake.sources.stations import read_stations_csv, typed_stations
from tremorlake.sources.tables import read_table


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_docs")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_stations(read_table(spark, tables_dir, "station_csv"))


def scan_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable archive documents as typed nested events."""
    return ar.scan_events_json(archive_lines(spark, tables_dir))


def quarantine_archive_docs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write unreadable archive lines to a side table and return it."""
    out = out or fresh_dir(spark, "quarantine")
    ar.quarantine_archive_docs(archive_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedupe_archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive document per event id."""
    return ar.dedupe_archive_events(archive_lines(spark, tables_dir))


def scan_archive_months(spark: SparkSession, tables_dir: str, years: int = 1, months: int = 1) -> DataFrame:
    """Events of the first `months` months of the first `years` archive years."""
    return ar.scan_archive_months(archive_lines(spark, tables_dir), years, months)


def compact_archive(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge each month's lines into one file per month folder; return the files' lines."""
    root = out or fresh_dir(spark, "compacted") + "/archive"
    lines = archive_lines(spark, tables_dir).select(ar.month_of_path(F.col("path")).alias("month"), F.col("doc").alias("line"))
    files.write_month_files(lines, root)
    return spark.read.text(f"{root}/*/*.json", lineSep="\n").select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})/[^/]+$", 1).alias("month"),
        F.col("value").alias("doc"),
    )


def archive_to_table(spark: SparkSession, tables_dir: str, out: str | None = None, files_per_month: int = 8) -> DataFrame:
    """Convert the JSON archive to a nested Parquet table partitioned by batch_month.

    Unreadable lines go to a quarantine table beside it. A rerun overwrites
    both, so the table never holds rows twice. Rows are spread over
    `files_per_month` writers per month by a hash of event_id, so a month that
    holds a large share of the archive is not written by a single task.
    """
    base = out or fresh_dir(spark, "archive_table")
    table, quarantine = f"{base}/events", f"{base}/quarantine"
    lines = archive_lines(spark, tables_dir)
    events = rl.archive_events(lines, quarantine, columns=None).withColumn("batch_month", ar.month_of_path(F.col("path")))
    (
        events.drop("written_at")
        .repartition("batch_month", F.pmod(F.xxhash64("event_id"), F.lit(files_per_month)))
        .write.mode("overwrite")
        .partitionBy("batch_month")
        .parquet(table)
    )
    return spark.read.parquet(table).select(F.col("batch_month").cast("string").alias("batch_month"), "path", *EVENT_COLUMNS)


def sink_events_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the catalog as wire-format JSON Lines and return it read back."""
    out = out or fresh_dir(spark, "events_json")
    ej.sink_events_json(read_table(spark, tables_dir, "quake_catalog"), out)
    return ej.read_events_json(spark, out).select(*EVENT_COLUMNS)


def write_archive(catalog: DataFrame, root: str, seed: int = ag.SEED, mn0: int = 0, mn1: int = 12, ncopy: int = 10) -> DataFrame:
    """Replicate `catalog` into the monthly JSON Lines archive under `root`.

    Documents use the wire names with RefTime and Arrival_time as text, one file
    per month folder; rewritten months are replaced whole. Returns the archive
    read back.
    """
    spark = catalog.sparkSession
    copies = ag.replicate_catalog(catalog, seed, mn0, mn1, ncopy, together=True)
    docs = copies.select(F.col("batch_month").alias("month"), ej.wire_docs(copies, arrival_as_text=True).alias("line"))
    months = files.write_month_files(docs, root, dealt=True)
    back = ar.scan_events_json(ar.read_archive(spark, root, months))
    return back.select("path", *EVENT_COLUMNS)


def augment_catalog(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The catalog enlarged into 120 batches and written as a monthly archive."""
    root = out or fresh_dir(spark, "augmented") + "/archive"
    return write_archive(read_table(spark, tables_dir, "quake_catalog"), root)


# ---------------------------------------------------------------------------
# Relocation


def relocate(spark: SparkSession, tables_dir: str, method: int = 2, out: str | None = None) -> DataFrame:
    """Relocate the archive with one method into a new location table."""
    base = out or fresh_dir(spark, "relocate")
    return rl.relocate(
        archive_lines(spark, tables_dir), _stations(spark, tables_dir), method, f"{base}/locations", f"{base}/quarantine"
    )


def relocate_archive_folder(spark: SparkSession, archive: str, stations_csv: str, method: int, out: str, months: list[str] | None = None) -> DataFrame:
    """Relocate from raw files: a folder of monthly JSON Lines files and a headerless station CSV.

    With `months`, only those month folders are listed and read.
    """
    stations = typed_stations(read_stations_csv(spark, stations_csv))
    lines = ar.by_month(ar.read_archive(spark, archive, months))
    return rl.relocate(lines, stations, method, f"{out}/locations", f"{out}/quarantine")


def relocate_archive_months(spark: SparkSession, archive: str, stations_csv: str, method: int, out: str, years: int = 1, months: int = 1) -> DataFrame:
    """Relocate the first `months` months of each of the first `years` years of a raw archive, to try a method.

    Other months play no part: they are not read, even if they repeat an event. A month without a
    folder adds nothing.
    """
    return relocate_archive_folder(spark, archive, stations_csv, method, out, ar.archive_month_keys(years, months))


def station_usage_archive_folder(spark: SparkSession, archive: str, stations_csv: str, out: str) -> DataFrame:
    """How many events each listed station recorded, from a raw archive folder and a headerless station CSV.

    Writes a new table `out`/station_usage and the unreadable documents to `out`/quarantine.
    """
    table = f"{out}/station_usage"
    rl.refuse_existing(spark, table)
    lines, stations = ar.by_month(ar.read_archive(spark, archive)), typed_stations(read_stations_csv(spark, stations_csv))
    events = rl.archive_events(lines, f"{out}/quarantine", ["event_id", "station"])
    rp.station_usage(stations, rp.codes_event_counts(events)).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def relocate_all_methods(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Relocate the archive with all three methods, one table each."""
    base = out or fresh_dir(spark, "relocate_all")
    tables = {m: f"{base}/method_{m}" for m in (0, 1, 2)}
    return rl.relocate_all_methods(archive_lines(spark, tables_dir), _stations(spark, tables_dir), tables, f"{base}/quarantine")


def relocate_new_months(spark: SparkSession, tables_dir: str, method: int = 2, out: str | None = None) -> DataFrame:
    """Relocate archive months missing from the output table and add them."""
    table = out or fresh_dir(spark, "relocate_months")
    return rl.relocate_new_months(archive_lines(spark, tables_dir), _stations(spark, tables_dir), method, table)


def evaluate_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the three location methods over the archive."""
    return quality.evaluate_methods(archive_lines(spark, tables_dir), _stations(spark, tables_dir))


def relocate_with_station_delays(spark: SparkSession, tables_dir: str, rounds: int = 5, out: str | None = None) -> DataFrame:
    """Relocate the archive by grid search, corrected for stations that report late or early."""
    out = out or fresh_dir(spark, "station_delays")
    return quality.relocate_with_station_delays(archive_lines(spark, tables_dir), _stations(spark, tables_dir), out, rounds)


def calibrate_wave_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well P wave speeds from 5 to 8 km/s explain the archive's arrivals."""
    return quality.calibrate_wave_speed(archive_lines(spark, tables_dir), _stations(spark, tables_dir))


def relocation_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each relocated event of the archive depends on a single arrival."""
    return quality.relocation_stability(archive_lines(spark, tables_dir), _stations(spark, tables_dir))


def relocate_with_depth(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Locate the archive's events in three dimensions, from P and S arrivals."""
    base = out or fresh_dir(spark, "relocate_depth")
    return rl.relocate_with_depth(archive_lines(spark, tables_dir), _stations(spark, tables_dir), f"{base}/locations", f"{base}/quarantine")


def publish_dashboard(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Relocate the archive by all methods and prepare the data of every dashboard view."""
    return dashboard.publish_dashboard(archive_lines(spark, tables_dir), _stations(spark, tables_dir), out or fresh_dir(spark, "dashboard"))
