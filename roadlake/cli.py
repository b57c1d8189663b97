"""Command line for the lake jobs, for ``spark-submit`` or ``python -m roadlake``.

Examples::

    python -m roadlake ingest --lake hdfs:///lakes/accidents --export hdfs:///landing/accidents.csv --batch 2
    python -m roadlake land --lake hdfs:///lakes/accidents --export hdfs:///landing/2025-01-04.csv --date 2025-01-04
    python -m roadlake resume --lake hdfs:///lakes/accidents --export hdfs:///landing/accidents.csv
    python -m roadlake silver --lake hdfs:///lakes/accidents --dates 2025-01-01 2025-01-03
    python -m roadlake publish --lake hdfs:///lakes/accidents --db accidents_db --table silver_accidents
    python -m roadlake gold --lake hdfs:///lakes/accidents
    python -m roadlake marts --lake hdfs:///lakes/accidents --names geo_metrics time_metrics
    python -m roadlake train --lake hdfs:///lakes/accidents
    python -m roadlake evaluate --lake hdfs:///lakes/accidents
    python -m roadlake report --lake hdfs:///lakes/accidents
    python -m roadlake dashboard --lake hdfs:///lakes/accidents
    python -m roadlake score --lake hdfs:///lakes/accidents --run-id rf-20250110
    python -m roadlake refresh --lake hdfs:///lakes/accidents --export hdfs:///landing/accidents.csv

The session comes from the launch (master, memory, ``spark.checkpoint.dir``).
Each command exits non-zero when its job fails.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from roadlake.lake import Lake
from roadlake.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadlake", description="Run one roadlake job.")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str, export: bool = False, files: int = 3) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--lake", required=True, help="root URI of the lake")
        if export:
            p.add_argument("--export", required=True, help="headered CSV export of accident reports")
            p.add_argument("--files", type=int, default=files, help="files per load folder; 0 sizes them adaptively")
        return p

    ingest = command("ingest", "land one batch of the export in bronze", export=True)
    ingest.add_argument("--batch", type=int, required=True, choices=(1, 2, 3))
    land = command("land", "land a whole export under one load date", export=True)
    land.add_argument("--date", required=True, help="load date, yyyy-mm-dd")
    command("resume", "land every batch not yet finished", export=True, files=0)
    silver = command("silver", "rebuild silver from bronze load dates")
    silver.add_argument("--dates", nargs="*", help="load dates (yyyy-mm-dd); default all finished")
    publish = command("publish", "publish silver as a catalog table")
    publish.add_argument("--db", default=jobs.DATABASE)
    publish.add_argument("--table", default=jobs.TABLE)
    publish.add_argument("--drop-first", action="store_true")
    publish.add_argument("--external", action="store_true", help="register the silver tree instead of copying it")
    mart = command("marts", "write data-mart tables from silver")
    mart.add_argument("--names", nargs="*", choices=sorted(jobs.MARTS), help="default: all")
    gold = command("gold", "write the top cities")
    gold.add_argument("--k", type=int, default=jobs.GOLD_SIZE)
    command("train", "fit, save and score the severity forest")
    command("evaluate", "print holdout confusion cells and accuracy")
    command("report", "write the holdout metrics document")
    command("dashboard", "print the stored metrics document as accuracy text and confusion grid")
    score = command("score", "score complete top-city rows with the saved model, stored per run")
    score.add_argument("--run-id", required=True)
    command("refresh", "run the whole flow", export=True, files=0)
    return parser


def _print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated below the column names."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job on the launch's session, return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"roadlake-{args.command}").getOrCreate()
    lake = Lake(args.lake)
    if args.command == "ingest":
        raw = jobs.read_export(spark, args.export)
        jobs.ingest_batch(spark, raw, lake, args.batch, files=args.files or None)
    elif args.command == "land":
        jobs.land_export(spark, jobs.read_export(spark, args.export), lake, args.date, files=args.files or None)
    elif args.command == "resume":
        jobs.resume_ingest(spark, jobs.read_export(spark, args.export), lake, args.files or None)
    elif args.command == "silver":
        jobs.build_silver(spark, lake, args.dates or None)
    elif args.command == "publish":
        jobs.publish_silver(spark, lake, args.db, args.table, drop_first=args.drop_first, external=args.external)
    elif args.command == "marts":
        jobs.write_marts(spark, lake, args.names or tuple(jobs.MARTS))
    elif args.command == "gold":
        jobs.top_cities(spark, lake, args.k)
    elif args.command == "train":
        jobs.train_severity(spark, lake)
    elif args.command == "evaluate":
        _print_rows(jobs.evaluate_severity(spark, lake))
    elif args.command == "report":
        _print_rows(jobs.metrics_report(spark, lake))
    elif args.command == "dashboard":
        _print_rows(jobs.dashboard(spark, lake).orderBy("Severity"))
    elif args.command == "score":
        jobs.write_predictions(spark, lake, args.run_id)
    elif args.command == "refresh":
        jobs.refresh_lake(spark, args.export, lake, files=args.files or None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
