"""The event archive: JSON Lines documents in monthly files `<root>/<yyyymm01>/<yyyymm01>.json`.

An archive line is (path, written_at, doc). Documents are parsed with a declared
wire schema that reads every scalar as text, then cast to typed columns, so a
quoted number and a bare one read alike and nothing is inferred. A line is
readable when it is one complete JSON object with an integer Event_id;
every other line is quarantined, so each input line lands in exactly one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.functions import calendar as cal
from tremorlake.functions.numbers import number
from tremorlake.schemas import ARCHIVE_LINE, WIRE_EVENT_FIELDS, WIRE_PICK_FIELDS, wire_text
from tremorlake.session import keep
from tremorlake.sources.files import list_files

_DOUBLE = {"ref_time", "latitude", "longitude", "depth", "magnitude"}
_INT = {"n_stations", "n_phases"}
_PICK_DOUBLE = {"arrival_time", "uncertainty", "residual"}
_PICK_INT = {"quality"}


def read_archive(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Read all files of all month folders, whatever their names, as lines (path, written_at, doc).

    path is the file's last three path parts, e.g. archive/19800101/19800101.json,
    and written_at its modification time. With `months`, only those month
    folders are listed and read.
    """
    root = root.rstrip("/")
    paths = [f"{root}/{'[0-9]' * 8}/*"]
    if months is not None:
        paths = [f"{root}/{m}/*" for m in months if list_files(spark, f"{root}/{m}")]
        if not paths:
            return spark.createDataFrame([], ARCHIVE_LINE)
    return spark.read.text(paths, lineSep="\n").select(
        F.substring_index("_metadata.file_path", "/", -3).alias("path"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("doc"),
    )


# A document is read inside another one, so that text after its end makes the whole unreadable.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(doc: Column, fields: T.StructType) -> Column:
    """The fields d of a JSON object, and an end that is null if the text does not end with it."""
    schema = T.StructType([T.StructField("d", fields), T.StructField("end", T.StringType())])
    return F.from_json(F.concat(F.lit('{"d":'), doc, F.lit(',"end":1}')), schema, _STRICT)


def _complete(doc: Column, parsed: Column) -> Column:
    """The fields of a complete JSON object; null for anything else."""
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    return F.when(parsed["end"].isNotNull() & alone, parsed["d"])


def event_id_of(doc: Column) -> Column:
    """The id of a readable event document; null for any other text. Only the id is read.

    Spark's quick lookups forgive single quotes and control characters, which no readable
    document has outside its texts, so documents that hold any are parsed by the declared rules.
    """
    strict = _complete(doc, _parsed(doc, T.StructType([T.StructField("Event_id", T.StringType())])))["Event_id"]
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    text = F.when(doc.contains("'") | doc.rlike(r"[\x00-\x1f]"), strict).when(alone, F.get_json_object(doc, "$.Event_id"))
    # Mentioned once, since Spark searches the document again for every mention. Any other text gives "", which is no number.
    return F.regexp_extract(text, r"(?s)^-?[0-9]+$.*", 0).try_cast("long")


def _typed_event(j: Column, event_fields: list[tuple[str, str]], pick_fields: list[tuple[str, str]]) -> list[Column]:
    cols = []
    for wire, ours in event_fields:
        v = j[wire]
        if ours == "event_id":
            v = F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("long"))
        elif ours in _DOUBLE:
            v = number(v)
        elif ours in _INT:
            v = v.try_cast("int")
        cols.append(v.alias(ours))

    def pick(o):
        fields = []
        for wire, ours in pick_fields:
            v = o[wire]
            if ours in _PICK_DOUBLE:
                v = number(v)
            elif ours in _PICK_INT:
                v = v.try_cast("int")
            fields.append(v.alias(ours))
        return F.struct(*fields)

    cols.append(F.transform(j["Observations"], pick).alias("picks"))
    return cols


def typed_events(lines: DataFrame, columns: Sequence[str] | None = None, keep_doc: bool = False) -> DataFrame:
    """Lines as typed nested events, whose event_id is null if a line is not readable.

    `columns` names the columns of events and picks to read, event_id among them; by default all
    are read. With `keep_doc` each line's text stays beside its event.

    Filters on an event's columns stay above a generator. Without one, Spark moves them below the
    parser and parses each document again for every column that they mention.
    """
    once = lambda value: F.explode(F.array(value))
    event_fields, pick_fields = ([f for f in fields if columns is None or f[1] in columns] for fields in (WIRE_EVENT_FIELDS, WIRE_PICK_FIELDS))
    line = ["path", "written_at", "doc"] if keep_doc else ["path", "written_at"]
    read = lines.select("path", "written_at", "doc", once(_parsed(F.col("doc"), wire_text(event_fields, pick_fields))).alias("_read"))
    parsed = read.select(*line, _complete(F.col("doc"), F.col("_read")).alias("_j"))
    typed = parsed.select(*line, once(F.struct(*_typed_event(F.col("_j"), event_fields, pick_fields))).alias("_e"))
    return typed.select(*line, "_e.*")


def scan_events_json(lines: DataFrame) -> DataFrame:
    """Readable archive lines as typed nested events, with path and written_at."""
    return typed_events(lines).where(F.col("event_id").isNotNull())


def quarantine_archive_docs(lines: DataFrame) -> DataFrame:
    """Archive lines that are not readable event documents, unchanged."""
    return lines.where(event_id_of(F.col("doc")).isNull()).select("path", "written_at", "doc")


def dedupe_archive_events(lines: DataFrame) -> DataFrame:
    """One typed event per id: latest written_at, then greatest path, then greatest doc text.

    Lines are chosen by their id alone and only the chosen ones are parsed. A max over the
    version and text keeps one candidate per id and partition before the shuffle, so an id
    repeated across many lines or files costs one row per partition. Unreadable lines compete
    as one more id, whose winner is no event; so each line's id is looked up only once.
    """
    best = lines.groupBy(event_id_of(F.col("doc")).alias("_id")).agg(F.max(F.struct("written_at", "path", "doc")).alias("w"))
    return scan_events_json(best.select("w.*"))


def read_once(lines: DataFrame, folder: str, quarantine: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The events of dedupe_archive_events, for jobs that use them more than once or also want the unreadable lines.

    Every line is parsed once and kept in the new folder `folder`, with the `columns` that
    typed_events takes. Texts are compared, and so shuffled, only for ids that several lines hold.
    Unreadable lines are written to `quarantine`, replacing what is there.
    """
    read = keep(typed_events(lines, columns, keep_doc=True), f"{folder}/lines")
    if quarantine:
        read.where("event_id is null").select("path", "written_at", "doc").write.mode("overwrite").parquet(quarantine)
    events = read.where("event_id is not null")
    # Kept, so that Spark knows that they are few before it joins them.
    repeated = keep(events.groupBy("event_id").count().where("count > 1").select("event_id"), f"{folder}/repeated")
    names = [c for c in read.columns if c != "doc"]
    version = F.struct("written_at", "path", "doc", F.struct(*names).alias("event"))
    best = events.join(repeated, "event_id", "left_semi").groupBy("event_id").agg(F.max(version).alias("w"))
    chosen = keep(best.select("w.event.*"), f"{folder}/chosen")
    return events.join(repeated, "event_id", "left_anti").select(*names).unionByName(chosen)


def by_month(lines: DataFrame) -> DataFrame:
    """Lines with their month folder as path, for archives whose file names have no say in which document counts."""
    name = F.substring_index("path", "/", -1)
    return lines.withColumn("path", F.substring("path", F.lit(1), F.length("path") - F.length(name)))


def scan_archive_months(lines: DataFrame, years: int = 1, months: int = 1) -> DataFrame:
    """Events of the selected month folders only; see archive_month_keys."""
    return scan_events_json(lines.where(month_of_path(F.col("path")).isin(archive_month_keys(years, months))))


def month_of_path(path: Column) -> Column:
    return cal.month_folder_of_path(path)


# DuckDB statements over the archive_docs table.
_PICK_SQL = """struct_pack(
    station := json_extract_string(o, '$.Station'), channel := json_extract_string(o, '$.Channel'),
    pick_type := json_extract_string(o, '$.Type'), phase := json_extract_string(o, '$.Phase'),
    first_motion := json_extract_string(o, '$.First_motion'),
    arrival_time := TRY_CAST(json_extract_string(o, '$.Arrival_time') AS DOUBLE),
    quality := TRY_CAST(json_extract_string(o, '$.Pick_quality') AS INTEGER),
    uncertainty := TRY_CAST(json_extract_string(o, '$.Uncertainty') AS DOUBLE),
    residual := TRY_CAST(json_extract_string(o, '$.Residual') AS DOUBLE))"""

_READABLE_SQL = """CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN
  coalesce(regexp_full_match(json_extract_string(doc, '$.Event_id'), '-?[0-9]+')
           AND TRY_CAST(json_extract_string(doc, '$.Event_id') AS BIGINT) IS NOT NULL, false)
  ELSE false END"""

SCANNED_EVENTS_SQL = f"""
SELECT path, written_at,
       CAST(json_extract_string(doc, '$.Event_id') AS BIGINT) AS event_id,
       json_extract_string(doc, '$.Type') AS event_type,
       TRY_CAST(json_extract_string(doc, '$.RefTime') AS DOUBLE) AS ref_time,
       TRY_CAST(json_extract_string(doc, '$.Latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(doc, '$.Longitude') AS DOUBLE) AS longitude,
       TRY_CAST(json_extract_string(doc, '$.Depth') AS DOUBLE) AS depth,
       TRY_CAST(json_extract_string(doc, '$.Magnitude') AS DOUBLE) AS magnitude,
       TRY_CAST(json_extract_string(doc, '$.N_sta') AS INTEGER) AS n_stations,
       TRY_CAST(json_extract_string(doc, '$.N_phase') AS INTEGER) AS n_phases,
       CASE WHEN json_type(doc, '$.Observations') = 'ARRAY'
            THEN list_transform(json_extract(doc, '$.Observations[*]'), lambda o: {_PICK_SQL}) END AS picks,
       doc
FROM (SELECT * FROM archive_docs WHERE {_READABLE_SQL})
"""

_SCANNED_COLUMNS = """path, written_at, event_id, event_type, ref_time, latitude, longitude, depth,
       magnitude, n_stations, n_phases, picks"""

SCAN_EVENTS_JSON_SQL = f"SELECT {_SCANNED_COLUMNS} FROM ({SCANNED_EVENTS_SQL})"

QUARANTINED_DOCS_SQL = f"SELECT path, written_at, doc FROM archive_docs WHERE NOT coalesce(({_READABLE_SQL}), false)"

DEDUPED_EVENTS_SQL = f"""
SELECT {_SCANNED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, path DESC, doc DESC) AS rn
  FROM ({SCANNED_EVENTS_SQL}))
WHERE rn = 1
"""

ARCHIVE_MONTHS_SQL = f"""
SELECT {_SCANNED_COLUMNS} FROM ({SCANNED_EVENTS_SQL})
WHERE path = 'archive/19800101/19800101.json'
"""

ARCHIVE_TABLE_SQL = f"""
SELECT regexp_extract(path, '(\\d{{8}})/[^/]*$', 1) AS batch_month, path, event_id, event_type, ref_time,
       latitude, longitude, depth, magnitude, n_stations, n_phases, picks
FROM ({DEDUPED_EVENTS_SQL})
"""

COMPACTED_LINES_SQL = """
SELECT regexp_extract(path, '(\\d{8})/[^/]*$', 1) AS month, doc FROM archive_docs
"""


def archive_month_keys(years: int = 1, months: int = 1) -> list[str]:
    """yyyymm01 keys of the first `months` months of each of the first `years` years from 1980."""
    return [f"{y}{m:02d}01" for y in range(1980, 1980 + years) for m in range(1, months + 1)]


def read_archive_table(spark: SparkSession, table: str, years: int | None = None, months: int | None = None) -> DataFrame:
    """Read the nested events table written by archive_to_table.

    With `years` and `months`, only the matching batch_month partitions are
    listed and read (partition pruning); other months cost nothing.
    """
    df = spark.read.option("basePath", table).parquet(table)
    df = df.withColumn("batch_month", F.col("batch_month").cast("string"))
    if years is not None and months is not None:
        df = df.where(F.col("batch_month").isin(archive_month_keys(years, months)))
    return df
