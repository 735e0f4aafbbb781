"""Medians, the comparison of location methods, station delays and relocation from pickfiles."""

import os
import statistics

import numpy as np
import pytest

from compare import assert_same
from tremorlake.functions.medians import medians
from tremorlake.operators import grid_search as gs
from tremorlake.operators import locate as loc
from tremorlake.operators.event_batches import deal_events
from tremorlake.plans import archive_jobs as aj
from tremorlake.plans import quality
from tremorlake.plans import relocate as rl
from tremorlake.session import cut_lineage


def test_medians_of_even_odd_and_repeated_values(spark):
    groups = {"even": [1.0, 4.0, 2.0, 3.0], "odd": [5.0, -1.0, 0.25], "one": [7.5], "tied": [0.0] * 5 + [9.0], "close": [0.0001, 0.0002, 0.0003, 0.0004], "apart": [0.0, 100.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "name string, value double")
    got = {r.name: r.median for r in medians(rows, ["name"]).select("name", "median").collect()}
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_methods_match_sql(spark, odd, duck_odd):
    assert_same(aj.evaluate_methods(spark, odd), duck_odd, quality.EVALUATED_METHODS_SQL)


def test_no_rounds_give_the_plain_grid_search(spark, odd, duck_odd):
    assert_same(aj.relocate_with_station_delays(spark, odd, rounds=0), duck_odd, rl.RELOCATED_SQL)


def test_a_late_station_is_found(spark, tmp_path):
    """Made-up events ringed by six stations, of which S0 reports 0.6 s late."""
    places = [(10, 0), (0, 12), (-9, 1), (1, -11), (8, 8), (-7, -8)]
    degrees = 1 / 111.1
    stations = spark.createDataFrame([(f"S{k}", x * degrees, y * degrees, 0.0) for k, (x, y) in enumerate(places)], "station string, station_longitude double, station_latitude double, station_depth double")
    docs = []
    for event in range(1, 13):
        ex, ey = event % 5 - 2, event % 3 - 1
        arrivals = [1000 + ((x - ex) ** 2 + (y - ey) ** 2) ** 0.5 / 6 + 0.6 * (k == 0) for k, (x, y) in enumerate(places)]
        picks = ", ".join(f'{{"Station": "S{k}", "Phase": "P", "Arrival_time": {t}}}' for k, t in enumerate(arrivals))
        docs.append(("archive/19800101/19800101.json", None, f'{{"Event_id": {event}, "RefTime": 1000, "Latitude": 0, "Longitude": 0, "Observations": [{picks}]}}'))
    lines = spark.createDataFrame(docs, "path string, written_at timestamp, doc string")
    out = str(tmp_path / "out")
    quality.relocate_with_station_delays(lines, stations, out)
    delays = {r.station: r.delay for r in spark.read.parquet(f"{out}/delays").collect()}
    assert max(delays, key=delays.get) == "S0" and delays["S0"] > 0.3
    with pytest.raises(FileExistsError):
        quality.relocate_with_station_delays(lines, stations, out)


def test_depth_search_is_exact_where_terms_cancel():
    """Late arrivals and very different weights must not hide the best node from the quick sums."""
    rng = np.random.default_rng(5)
    depths, (gx, gy) = np.arange(0, 61, 3.0), loc.Grid().positions()
    for late in (0, 1e5):
        x, y, z = rng.normal(0, 80, 9), rng.normal(0, 80, 9), rng.random(9)
        weights = rng.choice([0.01, 0.3, 5], 9) ** -2.0
        flat, deep = gs.distances(x, y, gx, gy) ** 2 / 36, (depths - z[:, None]) ** 2 / 36
        t = late + np.sqrt(x * x + y * y + 400) / 6 + rng.normal(0, 0.2, 9)
        r = t[:, None] - np.sqrt(deep[:, :, None] + flat[:, None, :]).reshape(9, -1)
        apart = r - weights @ r / weights.sum()
        want = weights @ (apart * apart)
        node, misfit = gs.best_node_in_depth(flat, deep, t, weights)
        assert node == gs.quantised(want).argmin() and misfit == pytest.approx(want[node], rel=1e-6)


def test_picks_dealt_once_serve_every_round(spark):
    """Station residuals from dealt picks are those of the plain search, and their picks are not shuffled again."""
    rng = np.random.default_rng(3)
    made_up = [(e, 45.0, -120.0, float(45 + rng.normal(0, 0.3)), float(-120 + rng.normal(0, 0.3)), f"S{rng.integers(9)}", "L", "PPPS"[k % 4], 0.0, float(rng.random() * 9)) for e in range(40) for k in range(6)]
    located = spark.createDataFrame(made_up, "event_id long, latitude double, longitude double, station_latitude double, station_longitude double, station string, event_type string, phase string, ref_time double, arrival_time double").repartition(3)
    picks = cut_lineage(deal_events(loc.search_picks(located, "station"))).where("x is not null and y is not null and t is not null")
    grid = loc.Grid()
    found = gs.station_lateness(picks, *grid.positions(), grid.velocity, dealt=True)
    shuffled = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(event_id" not in shuffled and "Exchange hashpartitioning(station" in shuffled
    want = {r.station: r.mean_residual for r in loc.station_residuals(located).collect() if r.mean_residual is not None}
    assert {r.station: r.mean_residual for r in found.collect()} == pytest.approx(want, abs=1e-9)
