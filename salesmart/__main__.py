"""Command-line jobs, for ``spark-submit`` or ``python -m salesmart``.

    python -m salesmart build-reports --lines /data/lines.parquet --out /reports/run-42
    python -m salesmart build-reports --lines /exports/2024-01/*.csv --csv --out /reports/run-43
    python -m salesmart stream-clean-lines --landing /landing --table /clean --checkpoint /ckpt/clean
    python -m salesmart stream-country-stats --landing /landing --table /boards/countries --checkpoint /ckpt/cs
    python -m salesmart refresh-reports --lines /data/lines.parquet --store /stores/reports
    python -m salesmart load-exports --folder /exports --table /tables/raw-lines
    python -m salesmart compare-reports --old /reports/run-42 --new /reports/run-43

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the cluster
defaults set.  Streaming commands run until stopped unless ``--once`` is given,
which drains what has landed and exits.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart.plans.exports import ExportTable
from salesmart.plans.incremental import ProfileStore, ReportStore
from salesmart.plans.pipeline import build_reports, compare_reports, load_reports
from salesmart.sources.csv import scan_lines_csv
from salesmart.sources.tables import conform_lines
from salesmart.streaming import jobs

STREAMS = {
    "stream-clean-lines": jobs.clean_lines_stream,
    "stream-country-stats": jobs.country_stats_stream,
    "stream-top-products": jobs.top_products_stream,
    "stream-daily-revenue": jobs.daily_revenue_stream,
    "stream-late-lines": jobs.late_lines_stream,
    "stream-dedup-lines": jobs.dedup_lines_stream,
    "stream-landing-volume": jobs.landing_volume_stream,
}


def _lines(spark: SparkSession, path: str, csv: bool):
    return scan_lines_csv(spark, path) if csv else conform_lines(spark.read.parquet(path))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build-reports", help="clean raw lines and publish the three reports to a new folder")
    build.add_argument("--lines", required=True, help="raw invoice lines: a Parquet path, or CSV with --csv")
    build.add_argument("--csv", action="store_true", help="read headed CSV exports instead of Parquet")
    build.add_argument("--out", required=True, help="new folder for the reports and their manifest")
    build.add_argument("--top", type=int, default=5, help="products kept per country")

    refresh = sub.add_parser("refresh-reports", help="merge not-yet-applied landing days into a report store")
    refresh.add_argument("--lines", required=True)
    refresh.add_argument("--csv", action="store_true")
    refresh.add_argument("--store", required=True)

    profiles = sub.add_parser("refresh-profiles", help="upsert customer profiles from not-yet-applied landing days")
    profiles.add_argument("--lines", required=True)
    profiles.add_argument("--csv", action="store_true")
    profiles.add_argument("--store", required=True)

    exports = sub.add_parser("load-exports", help="add the CSV exports that are new in a folder to a table of raw lines")
    exports.add_argument("--folder", required=True)
    exports.add_argument("--table", required=True)

    compare = sub.add_parser("compare-reports", help="list every figure that differs between two published report sets")
    compare.add_argument("--old", required=True)
    compare.add_argument("--new", required=True)

    for name in STREAMS:
        s = sub.add_parser(name, help=(STREAMS[name].__doc__ or "").splitlines()[0])
        s.add_argument("--landing", required=True, help="folder (or glob) where Parquet files of lines land")
        s.add_argument("--table", required=True, help="output table folder")
        s.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
        s.add_argument("--files-per-batch", type=int, default=None)
        s.add_argument("--once", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart {args.command}").getOrCreate()
    if args.command == "build-reports":
        build_reports(spark, _lines(spark, args.lines, args.csv), args.out, args.top).show(truncate=False)
    elif args.command == "refresh-reports":
        print(ReportStore(spark, args.store).apply(_lines(spark, args.lines, args.csv)))
    elif args.command == "refresh-profiles":
        print(ProfileStore(spark, args.store).apply(_lines(spark, args.lines, args.csv)))
    elif args.command == "load-exports":
        result = ExportTable(spark, args.table).load(args.folder)
        print("loaded:", ", ".join(result.loaded) or "nothing new")
        for name, missing in result.refused.items():
            print(f"refused: {name} lacks {', '.join(missing)}")
        return 1 if result.refused else 0
    elif args.command == "compare-reports":
        changes = compare_reports(load_reports(spark, args.old), load_reports(spark, args.new))
        changes.orderBy(*changes.columns[:5]).show(changes.count(), truncate=False)
    else:
        lines = jobs.landed_lines(spark, args.landing, args.files_per_batch)
        query = STREAMS[args.command](lines, args.table, args.checkpoint, available_now=args.once)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return 0


if __name__ == "__main__":
    sys.exit(main())
