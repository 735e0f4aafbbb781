"""Archive round trips, quarantine law, and relocation job guarantees."""

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal, spark_rows
from tremorlake.functions.numbers import DECIMAL, number
from tremorlake.plans import archive_jobs as aj
from tremorlake.plans import catalog_jobs as cj
from tremorlake.plans import relocate as rl
from tremorlake.sources import archive as ar


def test_every_line_lands_once(spark, odd):
    lines = aj.archive_lines(spark, odd)
    assert ar.scan_events_json(lines).count() + ar.quarantine_archive_docs(lines).count() == lines.count()


def test_quoted_and_bare_numbers_read_alike(spark):
    # made-up documents for the test: one quoted, one bare, one cut off
    docs = [
        '{"Event_id": 5, "RefTime": "766620110.3", "Observations": [{"Arrival_time": "766620114.25"}]}',
        '{"Event_id": 6, "RefTime": 766620110.3, "Observations": [{"Arrival_time": 766620114.25}]}',
        '{"Event_id": 7, "RefTime": "1.0", "Observ',
        '{"Event_id": "x8"}',
    ]
    lines = spark.createDataFrame([("p", None, d) for d in docs], "path string, written_at timestamp, doc string")
    got = {r.event_id: (r.ref_time, r.picks[0].arrival_time) for r in ar.scan_events_json(lines).collect()}
    assert got == {5: (766620110.3, 766620114.25), 6: (766620110.3, 766620114.25)}
    assert ar.quarantine_archive_docs(lines).count() == 2


def test_each_line_is_an_event_or_set_aside(spark):
    good = ['{"Event_id": 1}', ' {"Event_id": "2", "Observations": 5} ', '{"Event_id": 3, "Depth": "1d", "Magnitude": "2.5"}']
    bad = [
        '{"Event_id": 2}{"Event_id": 3}', '{"Event_id": 4} x', "{'Event_id': 5}", '{"Event_id": 6, "Depth": NaN}',
        '{"Event_id": 7}, "x": {"a": 1}', '{"Event_id": 8', '{"Event_id": 1.5}', "[1]", "", '{"Depth": 1}',
    ]
    lines = spark.createDataFrame([("archive/19800101/19800101.json", None, d) for d in good + bad], "path string, written_at timestamp, doc string")
    events = {r.event_id: r for r in ar.scan_events_json(lines).collect()}
    assert sorted(events) == [1, 2, 3] and events[3].depth is None and events[3].magnitude == 2.5
    assert sorted(r.doc for r in ar.quarantine_archive_docs(lines).collect()) == sorted(bad)
    assert ar.dedupe_archive_events(lines).count() == 3


def test_write_archive_reads_back_as_copies(spark, odd, tmp_path):
    catalog = cj.catalog(spark, odd).limit(50)
    back = aj.write_archive(catalog, str(tmp_path / "archive"), mn0=0, mn1=2, ncopy=2)
    assert back.count() == 4 * 50
    assert {r.path for r in back.select("path").distinct().collect()} == {
        "archive/19800101/19800101.json",
        "archive/19800201/19800201.json",
    }


def test_relocation_from_raw_folders(spark, odd, tmp_path):
    lines = aj.archive_lines(spark, odd).withColumn("written_at", F.lit("2020-01-01").cast("timestamp"))
    aj.compact_archive(spark, odd, out=str(tmp_path / "archive"))
    for file in (tmp_path / "archive").rglob("*.json"):
        os.utime(file, (0, 0))
    stations = spark.read.parquet(f"{odd}/station_csv.parquet")
    stations.coalesce(1).write.csv(str(tmp_path / "stations"), ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = aj.relocate_archive_folder(spark, str(tmp_path / "archive"), str(tmp_path / "stations"), 1, str(tmp_path / "out"))
    want = rl.relocate(lines, aj._stations(spark, odd), 1, str(tmp_path / "table"))
    assert_rows_equal(spark_rows(got), spark_rows(want))


def test_chosen_months_and_station_usage_from_raw_folders(spark, tmp_path):
    # Archive files made up for the test: event 1 is repeated in February, event 3 lies in March.
    doc = lambda k, lat, *codes: json.dumps({"Event_id": k, "Latitude": lat, "Longitude": 1, "Observations": [{"Station": c} for c in codes]})
    for month, name, lines in [
        ("19800101", "b.json", [doc(1, 10, "AA", "AA"), doc(2, 20, "AA", "bb"), "{"]),
        ("19800201", "a.json", [doc(1, 11, "CC")]),
        ("19800301", "a.json", [doc(3, 30, "AA")]),
    ]:
        (tmp_path / "archive" / month).mkdir(parents=True)
        (tmp_path / "archive" / month / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / "archive" / month / name, (0, 0))
    (tmp_path / "stations.csv").write_text("AA,1.0,2.0,0.1\nBB,1.0,2.0,0.1\nCC,3.0,,\nAA,1.5,2.5,0.1\n")
    job = lambda out, *months: {(r.event_id, r.latitude) for r in aj.relocate_archive_months(spark, str(tmp_path / "archive"), str(tmp_path / "stations.csv"), 0, str(tmp_path / out), *months).collect()}
    assert job("one") == {(1, 10.0), (2, 20.0)}
    assert job("two", 2, 2) == {(1, 11.0), (2, 20.0)}
    assert job("all", 5, 12) == {(1, 11.0), (2, 20.0), (3, 30.0)}
    with pytest.raises(FileExistsError):
        job("one")
    usage = aj.station_usage_archive_folder(spark, str(tmp_path / "archive"), str(tmp_path / "stations.csv"), str(tmp_path / "u"))
    assert sorted(tuple(r) for r in usage.select("station", "station_longitude", "n_events").collect()) == [("AA", 1.0, 2), ("AA", 1.5, 2), ("CC", 3.0, 1)]
    assert spark.read.parquet(str(tmp_path / "u" / "quarantine")).count() == 1
    with pytest.raises(FileExistsError):
        aj.station_usage_archive_folder(spark, str(tmp_path / "archive"), str(tmp_path / "stations.csv"), str(tmp_path / "u"))


def test_of_equally_new_documents_the_greatest_path_counts(spark):
    # Documents made up for the test; the smaller path has the greater text.
    rows = [("archive/19800101/a.json", '{"Event_id": 1, "Type": "z"}'), ("archive/19800101/b.json", '{"Event_id": 1, "Type": "a"}')]
    lines = spark.createDataFrame(rows, "path string, doc string").withColumn("written_at", F.lit("2020-01-01").cast("timestamp"))
    assert [r.event_type for r in ar.dedupe_archive_events(lines).collect()] == ["a"]
    assert [r.event_type for r in ar.dedupe_archive_events(ar.by_month(lines)).collect()] == ["z"]


def test_archive_table_prunes_months(spark, odd, tmp_path):
    base = str(tmp_path / "t")
    aj.archive_to_table(spark, odd, out=base)
    df = ar.read_archive_table(spark, f"{base}/events", years=1, months=2)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    assert {r.batch_month for r in df.select("batch_month").distinct().collect()} <= {"19800101", "19800201"}
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [cast(batch_month" in scan or "PartitionFilters: [isnotnull(batch_month" in scan
    assert df.count() == aj.archive_to_table(spark, odd, out=base).where(F.col("batch_month").isin("19800101", "19800201")).count()


def test_numbers_end_where_their_text_ends(spark):
    # Made-up texts: white space may follow a number, other line ends may not.
    texts = ["1", " 1.5\t", "1\n", "+7.", "1\u0085", "1\u2028", "1 2", "1\n2", "1d", "NaN", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r.n for r in rows.select("k", number(F.col("t")).alias("n")).orderBy("k").collect()] == [1.0, 1.5, 1.0, 7.0] + [None] * 8
    docs = ['{"Event_id": "%s"}' % t for t in (r"1", r"-2", r"3\n", r"4\u0085", r"5 ", r"x6")]
    lines = spark.createDataFrame([(str(k), d) for k, d in enumerate(docs)], "path string, doc string").selectExpr("path", "timestamp'2020-01-01' as written_at", "doc")
    assert sorted(r.event_id for r in ar.scan_events_json(lines).collect()) == [-2, 1, 3]
    assert sorted(r.path for r in ar.quarantine_archive_docs(lines).collect()) == ["3", "4", "5"]


def test_lines_read_once_give_the_chosen_events_and_the_unreadable_lines(spark, tmp_path):
    """Made-up rewrites: a later file, a greater path and a greater text each win; two lines are broken."""
    doc = lambda event, kind: f'{{"Event_id": {event}, "Type": "{kind}", "Observations": [{{"Station": "A", "Arrival_time": "1.5"}}]}}'
    rows = [("a/1/1", 1, doc(1, "old")), ("a/1/1", 2, doc(1, "new")), ("a/1/1", 1, doc(2, "x")), ("a/2/2", 1, doc(2, "a")), ("a/1/1", 1, doc(3, "a")), ("a/1/1", 1, doc(3, "b"))]
    rows += [("a/1/1", 1, doc(4, "same"))] * 3 + [("a/1/1", None, doc(5, "only")), ("a/1/1", 1, "{"), ("a/1/1", 1, doc(6, "x") + ",")]
    lines = spark.createDataFrame(rows, "path string, written_at int, doc string").withColumn("written_at", F.timestamp_seconds("written_at"))
    got = ar.read_once(lines, str(tmp_path / "kept"), str(tmp_path / "quarantine"))
    assert got.columns == ar.dedupe_archive_events(lines).columns
    assert sorted(map(str, got.collect())) == sorted(map(str, ar.dedupe_archive_events(lines).collect()))
    assert sorted((r.event_id, r.event_type) for r in got.collect()) == [(1, "new"), (2, "a"), (3, "b"), (4, "same"), (5, "only")]
    assert sorted(r.doc for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == sorted(["{", doc(6, "x") + ","])
    # Texts play no part once the lines are read.
    assert "from_json" not in got._jdf.queryExecution().executedPlan().toString()


def test_numbers_are_read_as_the_pattern_says(spark):
    texts = ["1", "-1.5", "+.5", "5.", "1e5", "1E-3", " 2 ", "\u00002", "\u007f2", "2\u0000", "1d", "1f", "0x1p3", "0X1p3", "+0x1p3", "NaN", "inf", "Infinity", "", ".", "-", "1e999", "1 2", "1_0", "\u0661", "5\n", "55696632.6881652", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number(F.col("t")).alias("got"), F.regexp_extract("t", DECIMAL, 1).try_cast("double").alias("want"))
    assert [r.t for r in rows.collect() if r.got != r.want] == []
