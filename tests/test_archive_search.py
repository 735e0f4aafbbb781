"""Wave speed, stability, depth search and dashboard over an archive, against SQL and worked examples."""

import json
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal, assert_same, duck_rows, spark_rows
from tremorlake.plans import archive_jobs as aj
from tremorlake.plans import dashboard, quality
from tremorlake.plans import relocate as rl

KM = 111.1
STATION = "station string, station_longitude double, station_latitude double, station_depth double"
# Four stations around an epicentre at 0, 0, at these km east and north of it.
PLACES = {"A": (9, 4), "B": (3, 16), "C": (-15, 4), "D": (3, -20)}


def archive_of(spark, arrivals, uncertainty=0.1):
    """Archive lines made up for the test: event k has P picks (or S, if the code ends in +) at these times."""
    docs = []
    for k, times in enumerate(arrivals):
        picks = [
            {"Station": s[0], "Phase": "S" if s.endswith("+") else "P", "Arrival_time": str(t), "Uncertainty": uncertainty} for s, t in times.items()
        ]
        docs.append(json.dumps({"Event_id": k, "RefTime": "0", "Latitude": 0, "Longitude": 0, "Observations": picks}))
    lines = spark.createDataFrame([("archive/19800101/19800101.json", d) for d in docs], "path string, doc string")
    return lines.withColumn("written_at", F.lit("2020-01-01").cast("timestamp"))


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(s, x / KM, y / KM, 0.0) for s, (x, y) in PLACES.items()], STATION)


@pytest.mark.parametrize(
    "job,sql",
    [(aj.calibrate_wave_speed, quality.WAVE_SPEEDS_SQL), (aj.relocation_stability, quality.STABILITY_SQL), (aj.publish_dashboard, dashboard.DASHBOARD_LOCATIONS_SQL)],
)
def test_equals_sql(spark, odd, duck_odd, job, sql):
    found = job(spark, odd)
    assert_same(found, duck_odd, f"SELECT {', '.join(found.columns)} FROM ({sql})")


def test_depth_search_equals_sql(spark, duck_odd, odd, tmp_path):
    # A ninth of the lines, as SQL pairs every pick with all 9261 nodes.
    lines = aj.archive_lines(spark, odd).where("pmod(hash(doc), 9) = 0")
    found = rl.relocate_with_depth(lines, aj._stations(spark, odd), str(tmp_path / "t"), str(tmp_path / "q"))
    lines.write.parquet(str(tmp_path / "lines"))
    sql = rl.DEPTH_LOCATIONS_SQL.replace("archive_docs", f"read_parquet('{tmp_path}/lines/*.parquet')")
    assert found.count() > 20
    assert_rows_equal(spark_rows(found), duck_rows(duck_odd, sql))


def test_true_depth_and_node_are_found(spark, stations, tmp_path):
    def times(x, y, z):
        far = {s: math.dist((x, y, z), (*p, 0)) for s, p in PLACES.items()}
        return {s: d / 6 + 2 for s, d in far.items()} | {f"{s}+": d / 6 * 3**0.5 + 2 for s, d in far.items()}

    lines = archive_of(spark, [times(3, -2, 12), times(-7, 5, 0), {"A": 1, "B": 2, "C": 3}])
    found = rl.relocate_with_depth(lines, stations, str(tmp_path / "t"), str(tmp_path / "q")).collect()
    assert {r.event_id: (round(r.longitude * KM), round(r.latitude * KM), r.depth, r.n_picks) for r in found} == {0: (3, -2, 12.0, 8), 1: (-7, 5, 0.0, 8)}
    assert max(r.rms for r in found) < 1e-6
    with pytest.raises(FileExistsError):
        rl.relocate_with_depth(lines, stations, str(tmp_path / "t"), str(tmp_path / "q"))


def test_depth_search_example(spark, stations, tmp_path):
    lines = archive_of(spark, [{"A+": 1, "B+": 2, "C+": 3, "D+": 4}])
    (row,) = rl.relocate_with_depth(lines, stations, str(tmp_path / "t"), str(tmp_path / "q")).collect()
    node = 2932
    assert (row.depth, round(row.rms, 6)) == (3.0 * (node // 441), 0.046827)
    assert (round(row.longitude * KM), round(row.latitude * KM)) == (node % 21 - 10, node % 441 // 21 - 10)


def test_stability_example_and_common_delay(spark, stations):
    times = {"A": 1, "B": 3, "C": 3, "D": 4}
    lines = archive_of(spark, [times, {s: t + 1000 for s, t in times.items()}, {"A": 1, "B": 2, "C": 3}])
    rows = quality.relocation_stability(lines, stations).collect()
    assert sorted((r.event_id, r.n_picks, round(r.max_shift_km, 6), round(r.mean_shift_km, 6), r.station) for r in rows) == [
        (0, 4, 9.486833, 4.871708, "D"), (1, 4, 9.486833, 4.871708, "D"),
    ]


def test_the_true_wave_speed_is_the_best(spark, stations):
    events = [{s: 3 + math.dist((x, y), p) / 6.75 for s, p in PLACES.items()} for x, y in ((1, 2), (-4, 7), (8, -3))]
    rows = quality.calibrate_wave_speed(archive_of(spark, events), stations).collect()
    assert len(rows) == 13 and [r.speed for r in rows if r.best] == [6.75]
    assert {(r.n_events, r.n_picks) for r in rows} == {(3, 12)}
    assert quality.calibrate_wave_speed(archive_of(spark, [{}]), stations).count() == 0
