"""Command line: run a job over a folder of input tables.

    python -m tremorlake relocate --tables DIR --method 2 --out OUT
    python -m tremorlake relocate --archive DIR --stations CSV --method 2 --out OUT
    python -m tremorlake relocate-all --tables DIR --out OUT
    python -m tremorlake ingest --tables DIR --out OUT
    python -m tremorlake ingest --pickfiles DIR --out OUT
    python -m tremorlake augment --tables DIR --out OUT
    python -m tremorlake archive-table --tables DIR --out OUT

With spark-submit the session comes from the submit settings; run directly, a
local session is started. Outputs go to OUT, which must not hold a location table
already.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tremorlake.plans import archive_jobs, ingest_jobs
from tremorlake.session import build_session


def _session(master: str | None) -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return build_session(master or "local[*]")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["relocate", "relocate-all", "ingest", "augment", "archive-table"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet inputs")
    source.add_argument("--archive", help="relocate: folder of monthly JSON Lines files")
    source.add_argument("--pickfiles", help="ingest: folder of pickfiles")
    parser.add_argument("--stations", help="relocate with --archive: headerless station CSV")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--method", type=int, default=2, help="location method for relocate: 0, 1 or 2")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    if args.archive and not (args.job == "relocate" and args.stations) or args.pickfiles and args.job != "ingest":
        parser.error("--archive goes with relocate and --stations, --pickfiles with ingest")
    spark = _session(args.master)
    if args.archive:
        df = archive_jobs.relocate_archive_folder(spark, args.archive, args.stations, args.method, args.out)
    elif args.pickfiles:
        df = ingest_jobs.ingest_pickfile_folder(spark, args.pickfiles, args.out)
    elif args.job == "relocate":
        df = archive_jobs.relocate(spark, args.tables, method=args.method, out=args.out)
    elif args.job == "relocate-all":
        df = archive_jobs.relocate_all_methods(spark, args.tables, out=args.out)
    elif args.job == "ingest":
        df = ingest_jobs.ingest_pickfiles(spark, args.tables, out=args.out)
    elif args.job == "augment":
        df = archive_jobs.augment_catalog(spark, args.tables, out=f"{args.out.rstrip('/')}/archive")
    else:
        df = archive_jobs.archive_to_table(spark, args.tables, out=args.out)
    print(f"{args.job}: {df.count()} rows written under {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
