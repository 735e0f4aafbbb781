"""Continuous relocation and station usage as archive files arrive.

Archive files (`.../<yyyymm01>/<yyyymm01>.json`) are read with Structured
Streaming's file source, oldest first; a month that is rewritten arrives again
as a new file. Each micro-batch goes through the same batch operators as the
relocation job inside foreachBatch, and its results are written to
`<out>/log/epoch=<id>` with overwrite. Spark's checkpoint records which files
each epoch read, so after a stop the unfinished epoch is replayed with the same
files and its log folder is simply rewritten: nothing is lost or doubled.

The current table resolves the log by event id, keeping the latest version by
(written_at, path). Within one epoch the dedupe rule (including the doc-text
tie-break) has already picked one document per id; two epochs never share a
(written_at, path) because each file is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators import locate as loc
from tremorlake.operators import picks as pk
from tremorlake.operators import reports as rp
from tremorlake.plans import relocate as rl
from tremorlake.schemas import LOCATION_COLUMNS
from tremorlake.session import fresh_dir
from tremorlake.sources import archive as ar
from tremorlake.sources import files

FAR_PAST = "36500d"  # the file source must not skip old archive files by age


def read_archive_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive lines (path, written_at, doc) from files arriving anywhere under `root`."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("maxFileAge", FAR_PAST).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).select(
        F.substring_index("_metadata.file_path", "/", -3).alias("path"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("doc"),
    )


def _epoch_dir(out: str, kind: str, epoch_id: int) -> str:
    return f"{out.rstrip('/')}/{kind}/epoch={epoch_id}"


def _read_log(spark: SparkSession, out: str, kind: str, schema: str) -> DataFrame:
    path = f"{out.rstrip('/')}/{kind}"
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _latest(log: DataFrame, payload: list[str]) -> DataFrame:
    best = log.groupBy("event_id").agg(F.max(F.struct("written_at", "path", *payload)).alias("w"))
    return best.select("event_id", *[F.col(f"w.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------------------
# Relocation


def relocate_stream(
    lines: DataFrame,
    stations: DataFrame,
    method: int,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    origin: str = "mean",
) -> StreamingQuery:
    """Start the continuous relocation of a streaming archive-line DataFrame.

    Unreadable lines go to `<out>/quarantine`; locations to `<out>/log`; see
    current_locations for the table with one row per event.
    """
    loc.check_method(method)

    def batch(df: DataFrame, epoch_id: int) -> None:
        kept = fresh_dir(df.sparkSession, "arrived")
        events = ar.read_once(df, kept, _epoch_dir(out, "quarantine", epoch_id), pk.LOCATING_COLUMNS)
        located = rl.locate_events(events, stations, method, origin)
        # An event that cannot be located is logged without a method, so that it replaces its older location.
        versions = events.select("event_id", "written_at", "path")
        versions.join(located, "event_id", "left").select("event_id", "written_at", "path", "latitude", "longitude", "method").write.mode(
            "overwrite"
        ).parquet(_epoch_dir(out, "log", epoch_id))
        files.remove_own(df.sparkSession, kept)

    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_locations(spark: SparkSession, out: str) -> DataFrame:
    """One row per event id: the location from its latest document."""
    log = _read_log(
        spark, out, "log", "event_id long, written_at timestamp, path string, latitude double, longitude double, method int"
    )
    return _latest(log, ["latitude", "longitude", "method"]).where("method is not null").select(*LOCATION_COLUMNS)


# ---------------------------------------------------------------------------
# Station usage


def station_usage_stream(
    lines: DataFrame, stations: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the usage table current as archive files arrive; see current_usage.

    Each epoch logs, per event, its version and the station codes of its picks,
    then writes a new usage table from the latest version of every event, so a
    rewritten event counts once with its latest content.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        kept = fresh_dir(spark, "arrived")
        events = ar.read_once(df, kept, columns=["event_id", "station"])
        codes = F.array_distinct(F.transform(F.coalesce(F.col("picks"), F.array()), lambda p: p["station"]))
        events.select("event_id", "written_at", "path", codes.alias("codes")).write.mode("overwrite").parquet(
            _epoch_dir(out, "log", epoch_id)
        )
        files.remove_own(spark, kept)
        usage_now(spark, out, stations).write.mode("overwrite").parquet(_epoch_dir(out, "usage", epoch_id))

    writer = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def usage_now(spark: SparkSession, out: str, stations: DataFrame) -> DataFrame:
    """Station usage over the latest version of every logged event."""
    log = _read_log(spark, out, "log", "event_id long, written_at timestamp, path string, codes array<string>")
    latest = _latest(log, ["codes"])
    pairs = latest.select("event_id", F.explode("codes").alias("station"))
    counts = pk.join_codes(pairs, stations).groupBy("station").agg(F.countDistinct("event_id").alias("n_events"))
    return rp.station_usage(stations, counts)


def current_usage(spark: SparkSession, out: str) -> DataFrame:
    """The usage table of the latest epoch that was written completely."""
    epochs = [int(d[len("epoch="):]) for d in files.list_dirs(spark, f"{out.rstrip('/')}/usage")]
    done = [e for e in epochs if files.exists(spark, f"{_epoch_dir(out, 'usage', e)}/_SUCCESS")]
    return spark.read.parquet(_epoch_dir(out, "usage", max(done)))


def _usage_over_archive_sql() -> str:
    """DuckDB statement for the final usage table over archive_docs and station_csv."""
    body = rp.STATION_USAGE_SQL.strip()
    return f"WITH quake_catalog AS ({ar.DEDUPED_EVENTS_SQL}), " + body[len("WITH "):]


ARCHIVE_STATION_USAGE_SQL = _usage_over_archive_sql()
