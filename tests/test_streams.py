"""Streams over files written by the test: delivery in two rounds equals the batch job."""

import os
import time

from compare import assert_rows_equal, spark_rows
from tremorlake.plans import archive_jobs as aj
from tremorlake.plans import relocate as rl
from tremorlake.streaming import archive_streams as st


def write_archive_files(spark, odd, landing, paths):
    """Lay out archive_docs lines of the given month paths as files, one per (path, written_at)."""
    rows = aj.archive_lines(spark, odd).where(__import__("pyspark.sql.functions", fromlist=["col"]).col("path").isin(paths)).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.path, r.written_at), []).append(r.doc)
    for i, ((path, written_at), docs) in enumerate(sorted(groups.items(), key=lambda kv: kv[0][1])):
        f = os.path.join(landing, f"v{written_at:%Y%m%d%H%M%S%f}", path)
        os.makedirs(os.path.dirname(f), exist_ok=True)
        with open(f, "w") as fh:
            fh.write("\n".join(docs) + "\n")
        t = written_at.timestamp()
        os.utime(f, (t, t))


def test_relocate_stream_restarts_without_loss(spark, odd, tmp_path):
    months = [r.path for r in aj.archive_lines(spark, odd).select("path").distinct().orderBy("path").limit(6).collect()]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stations = aj._stations(spark, odd)
    write_archive_files(spark, odd, landing, months[:3])
    st.relocate_stream(st.read_archive_stream(spark, landing, 2), stations, 1, out, ck).awaitTermination()
    write_archive_files(spark, odd, landing, months[3:])
    st.relocate_stream(st.read_archive_stream(spark, landing, 2), stations, 1, out, ck).awaitTermination()
    lines = aj.archive_lines(spark, odd).where(__import__("pyspark.sql.functions", fromlist=["col"]).col("path").isin(months))
    want = rl.locate_events(rl.archive_events(lines), stations, 1)
    assert_rows_equal(spark_rows(st.current_locations(spark, out)), spark_rows(want))
