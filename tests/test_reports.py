"""Report semantics on small hand-made tables."""

USAGE = "station string, station_longitude double, station_latitude double, station_depth double, n_events long"


def test_approximate_counts_stay_within_bound(spark, odd):
    from tremorlake.plans import catalog_jobs as cj

    exact = {r.station: r.n_events for r in cj.station_event_counts(spark, odd).collect()}
    approx = {r.station: r.n_events for r in cj.approx_station_event_counts(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, 0.05 * v)
    again = {r.station: r.n_events for r in cj.approx_station_event_counts(spark, odd).collect()}
    assert again == approx
