"""Hand-computed locator cases and the equivalence of native and pandas paths."""

import math

import pytest

from tremorlake.operators import locate as loc
from tremorlake.operators import picks as pk
from tremorlake.plans import catalog_jobs as cj
from tremorlake.schemas import LOCATED_PICK_COLUMNS

KM = 111.1
SCHEMA = (
    "event_id long, latitude double, longitude double, station_latitude double, station_longitude double, "
    "station string, event_type string, phase string, ref_time double, arrival_time double"
)
# Four stations around an epicentre at 0, 0, at (x, y) km of (9, 4), (3, 16), (-15, 4), (3, -20).
STATIONS_KM = [(9, 4), (3, 16), (-15, 4), (3, -20)]


def located_rows(event_id, arrivals, phase="P"):
    return [
        (event_id, 0.0, 0.0, y / KM, x / KM, f"S{i}", "L", phase, 0.0, float(t))
        for i, ((x, y), t) in enumerate(zip(STATIONS_KM, arrivals))
    ]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "arrivals,origin,node",
    [
        ([1, 2, 3, 4], "mean", 307),
        ([1, 2, 3, 4], "sum", 307),
        ([2, 3, 4, 5], "mean", 307),
        ([2, 3, 4, 5], "sum", 83),
        ([1], "mean", 0),
    ],
)
def test_grid_hand_cases(spark, arrivals, origin, node):
    df = spark.createDataFrame(located_rows(1, arrivals), SCHEMA)
    r = one(loc.locate_grid(df, origin=origin))
    gx, gy = node % 21 - 10, node // 21 - 10
    assert math.isclose(r.latitude, gy / KM, abs_tol=1e-12)
    assert math.isclose(r.longitude, gx / KM, abs_tol=1e-12)
    assert r.method == 2


def test_grid_sum_misfit_value(spark):
    df = spark.createDataFrame(located_rows(1, [2, 3, 4, 5]), SCHEMA)
    m = loc.grid_misfit(df, origin="sum").where("node = 83").collect()[0]
    assert round(m.misfit, 6) == 10.387187
    assert (m.gx, m.gy) == (10, -7)


def test_only_s_picks_take_the_corner(spark):
    df = spark.createDataFrame(located_rows(7, [1, 2, 3, 4], phase="S"), SCHEMA)
    r = one(loc.locate_grid(df))
    assert math.isclose(r.latitude, -10 / KM) and math.isclose(r.longitude, -10 / KM)
    assert loc.grid_misfit(df).count() == 0


def test_min_picks_drops_thin_events(spark):
    df = spark.createDataFrame(located_rows(1, [1]) + located_rows(2, [1, 2, 3, 4]), SCHEMA)
    assert {r.event_id for r in loc.locate_grid(df, min_picks=2).collect()} == {2}


def test_origin_mean_ignores_a_common_shift(spark):
    base = located_rows(1, [1.3, 2.1, 2.9, 4.4])
    shifted = [r[:-1] + (r[-1] + 37.5,) for r in located_rows(1, [1.3, 2.1, 2.9, 4.4])]
    a = one(loc.locate_grid(spark.createDataFrame(base, SCHEMA)))
    b = one(loc.locate_grid(spark.createDataFrame(shifted, SCHEMA)))
    assert (a.latitude, a.longitude) == (b.latitude, b.longitude)


def test_noise_free_picks_recover_planted_node(spark):
    rows = []
    for eid, (px, py) in enumerate([(3, -2), (-7, 5), (0, 0), (10, 10)]):
        for i, (x, y) in enumerate(STATIONS_KM):
            t = 5.0 + math.hypot(px - x, py - y) / 6.0
            rows.append((eid, 0.0, 0.0, y / KM, x / KM, f"S{i}", "L", "P", 0.0, t))
    got = {r.event_id: (round(r.latitude * KM), round(r.longitude * KM)) for r in loc.locate_grid(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (-2, 3), 1: (5, -7), 2: (0, 0), 3: (10, 10)}


def test_centroid_example(spark):
    events = spark.createDataFrame(
        [(1, "L", 0.0, 47.5, -123.5, 1.0, 1.0, 3, 4, [
            ("AAA", "EHZ", "Phase", "P", "U", 1.0, 0, 0.1, 0.0),
            ("AAA", "EHZ", "Phase", "S", "U", 2.0, 0, 0.1, 0.0),
            ("BBB", "EHZ", "Phase", "P", "U", 1.5, 0, 0.1, 0.0),
            ("ZZZ", "EHZ", "Phase", "P", "U", 1.5, 0, 0.1, 0.0),
        ])],
        "event_id long, event_type string, ref_time double, latitude double, longitude double, depth double, "
        "magnitude double, n_stations int, n_phases int, picks array<struct<station:string,channel:string,"
        "pick_type:string,phase:string,first_motion:string,arrival_time:double,quality:int,uncertainty:double,residual:double>>",
    )
    stations = spark.createDataFrame(
        [("AAA", -122.0, 46.0, 0.0), ("BBB", -125.0, 49.0, 0.0)],
        "station string, station_longitude double, station_latitude double, station_depth double",
    )
    located = pk.join_picks_stations(pk.explode_picks(events), stations)
    assert located.columns == LOCATED_PICK_COLUMNS
    r = one(loc.locate_centroid(located))
    assert (r.latitude, r.longitude, r.method) == (47.0, -123.0, 1)
    p = one(loc.locate_centroid_per_event(located))
    assert (p.latitude, p.longitude, p.method) == (47.0, -123.0, 1)


def test_unknown_method_and_origin(spark):
    with pytest.raises(ValueError):
        loc.check_method(3)
    with pytest.raises(ValueError):
        loc.locate_grid(spark.createDataFrame(located_rows(1, [1]), SCHEMA), origin="median")


def test_result_ignores_partitioning(spark, odd):
    from tremorlake.plans import catalog_jobs as cj

    located = cj.located_picks(spark, odd)
    a = sorted(loc.locate_grid(located).collect())
    b = sorted(loc.locate_grid(located.repartition(3, "station")).collect())
    assert a == b


def test_huge_misfits_still_pick_the_least(spark):
    """Arrivals far off the origin time push every misfit past the long-packed range."""
    import pandas as pd

    rows = located_rows(1, [4.0e5, 4.1e5, 3.9e5, 4.05e5])
    df = spark.createDataFrame(rows, SCHEMA)
    for origin in ("sum", "mean"):
        got = one(loc.locate_grid(df, origin=origin))
        want = loc.grid_search_pandas(pd.DataFrame(rows, columns=LOCATED_PICK_COLUMNS), origin=origin).iloc[0]
        assert math.isclose(got.latitude, want.latitude, abs_tol=1e-12)
        assert math.isclose(got.longitude, want.longitude, abs_tol=1e-12)


def test_chosen_nodes_and_residuals_of_a_hand_made_event(spark):
    km = 1 / 111.0
    columns = "event_id long, station string, phase string, arrival_time double, ref_time double, latitude double, longitude double, station_latitude double, station_longitude double"
    one = spark.createDataFrame([(1, "A", "P", 3.0, 0.0, 46.0, -120.0, 46.0 + km, -120.0), (2, "A", "S", 3.0, 0.0, 46.0, -120.0, 46.0, -120.0)], columns)
    row = loc.station_residuals(one).collect()
    assert [(r.station, r.n_picks, round(r.mean_residual, 9), r.spread) for r in row] == [("A", 1, 0.0, 0.0)]
    compared = {r.event_id: (r.node_mean, r.node_sum) for r in loc.grid_origin_shift_compare(one).collect()}
    assert compared[2] == (0, 0) and compared[1][0] == 0
    assert [r.event_id for r in loc.locate_grid(one, min_picks=1).collect()] == [1]


def test_residuals_sum_to_zero(spark, odd):
    rows = cj.station_residuals(spark, odd).collect()
    assert abs(sum(r.n_picks * r.mean_residual for r in rows)) < 1e-4 and all(r.spread >= 0 for r in rows)


def test_grid_travel_times_pair_each_pick_with_every_node(spark):
    picks = spark.createDataFrame([(1, "S0", 9.0, 4.0), (1, "S1", 3.0, 16.0)], "event_id long, station string, x_km double, y_km double")
    rows = {(r.station, r.node): r for r in loc.grid_travel_times(picks).collect()}
    assert len(rows) == 2 * 441
    corner, inner = rows["S0", 0], rows["S1", 307]
    assert (corner.gx, corner.gy, inner.gx, inner.gy) == (-10, -10, 3, 4)
    assert corner.distance_km == pytest.approx(math.hypot(19, 14))
    assert (inner.distance_km, inner.travel_time) == pytest.approx((12, 2))
    assert loc.grid_travel_times(picks.limit(0)).isEmpty()
