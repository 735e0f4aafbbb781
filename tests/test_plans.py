"""Physical plan checks: broadcast joins, pushed filters, no Python on native paths."""

from tremorlake.operators import locate as loc
from tremorlake.operators import picks as pk
from tremorlake.plans import archive_jobs as aj
from tremorlake.plans import catalog_jobs as cj
from tremorlake.sources import archive as ar


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_join_is_broadcast(spark, odd):
    p = plan(cj.join_picks_stations(spark, odd))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_batch_range_reaches_the_scan(spark, odd):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    p = plan(cj.locations_for_batch(spark, odd))
    assert "PushedFilters" in p and "GreaterThanOrEqual(event_id" in p and "LessThan(event_id" in p


def test_grid_search_shuffles_once_and_stays_native(spark, odd):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(cj.locate_grid(spark, odd))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange hashpartitioning") == 1
    assert "Python" not in p and "ArrowEval" not in p and "FlatMapGroupsInPandas" not in p


def test_projection_prunes_the_catalog_scan(spark, odd):
    p = plan(cj.locate_catalog(spark, odd))
    assert "ReadSchema: struct<event_id:bigint,latitude:double,longitude:double>" in p


def test_custom_locator_uses_grouped_pandas(spark, odd):
    assert "FlatMapGroupsInPandas" in plan(cj.locate_custom(spark, odd))
    assert isinstance(loc.Grid().n_nodes, int)


def test_each_archive_document_is_parsed_once(spark, odd):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        events, lines = ar.dedupe_archive_events(aj.archive_lines(spark, odd)), aj.archive_lines(spark, odd)
        assert plan(pk.explode_picks(events).where("event_id > 0 and latitude > 0")).count("from_json(StructField(d,StructType(StructField(Event_id,StringType,true),") == 1
        # A filter's own line; the scan below it repeats the condition.
        line = next(t for t in plan(ar.quarantine_archive_docs(lines)).splitlines() if "Filter " in t)
        assert line.count("get_json_object(") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
