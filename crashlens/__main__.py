"""Command line: run the batch report, or refresh it as files arrive.

    python -m crashlens report --input /data/feed --output /data/report
    spark-submit --py-files crashlens.zip crashlens/__main__.py report \\
        --input /data/feed --output /data/report
    python -m crashlens report --input-format csv \\
        --table units=/raw/Units.csv --table primary_person=/raw/Persons.csv \\
        --table charges=/raw/Charges.csv --table damages=/raw/Damages.csv \\
        --output /data/report

    python -m crashlens refresh --state /data/report_state \\
        --source units=/feed/units --source primary_person=/feed/persons \\
        --source charges=/feed/charges --source damages=/feed/damages

With ``--input`` each table is ``<input>/<name>.parquet`` (or ``<name>.csv``
for CSV); ``--table name=path`` overrides single tables. CSV extracts are
read by header name and typed (see :mod:`crashlens.sources.csv_ingest`); rows
with values that fail are also kept below ``<output>/quarantine``.
The stored tables and the report are written below ``--output``; running
the same command again after a stop resumes the run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.plans.incremental import incremental_report_refresh
from crashlens.plans.report import REPORT_INPUTS, run_report
from crashlens.session import configure
from crashlens.sources.csv_ingest import read_raw, typed_and_quarantine
from crashlens.sources.sinks import input_version, write_current
from crashlens.sources.tables import CrashTables


def _paths(args: argparse.Namespace) -> dict[str, str]:
    suffix = "parquet" if args.input_format == "parquet" else "csv"
    paths = {}
    if args.input:
        paths = {name: f"{args.input.rstrip('/')}/{name}.{suffix}" for name in REPORT_INPUTS}
    for item in args.table or []:
        name, _, path = item.partition("=")
        if name not in REPORT_INPUTS or not path:
            raise SystemExit(f"--table wants name=path with name in {', '.join(REPORT_INPUTS)}")
        paths[name] = path
    missing = [n for n in REPORT_INPUTS if n not in paths]
    if missing:
        raise SystemExit(f"no location for {', '.join(missing)}")
    return paths


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run the eight analyses and write the report")
    report.add_argument("--input", help="folder with one table per name")
    report.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    report.add_argument("--table", action="append", help="name=path for one table")
    report.add_argument("--output", required=True, help="folder for stored tables and the report")
    report.add_argument("--show", type=int, default=100, help="report rows to print")
    report.add_argument("--parallel", type=int, default=4, help="stored tables written at once")
    refresh = commands.add_parser("refresh", help="bring the report up to date with newly arrived files")
    refresh.add_argument("--source", action="append", required=True, help="name=folder where that table's files land")
    refresh.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    refresh.add_argument("--state", required=True, help="folder holding the refresh's states and reports")
    refresh.add_argument("--show", type=int, default=100, help="report rows to print")
    args = parser.parse_args(argv)

    session = spark or SparkSession.builder.appName("crashlens-report").getOrCreate()
    configure(session)
    if args.command == "refresh":
        return _refresh(session, args)
    paths = _paths(args)
    if args.input_format == "parquet":
        tables = CrashTables(session, paths=paths)
    else:
        typed = {}
        for name, path in paths.items():
            raw = read_raw(session, path)
            typed[name], rejected = typed_and_quarantine(raw, name)
            folder = f"{args.output.rstrip('/')}/quarantine/{name}"
            write_current(session, lambda rows=rejected: rows, folder, input_version(raw))
        tables = CrashTables(session, frames=typed)
    result = run_report(
        session, tables, args.output, cache_inputs=args.input_format == "csv", parallelism=args.parallel
    )
    result.orderBy("analysis", "rank").show(args.show, truncate=False)
    return 0


def _refresh(session: SparkSession, args: argparse.Namespace) -> int:
    sources = {}
    for item in args.source:
        name, _, folder = item.partition("=")
        if name not in REPORT_INPUTS or not folder:
            raise SystemExit(f"--source wants name=folder with name in {', '.join(REPORT_INPUTS)}")
        sources[name] = folder
    missing = [n for n in REPORT_INPUTS if n not in sources]
    if missing:
        raise SystemExit(f"no folder for {', '.join(missing)}")
    report = incremental_report_refresh(session, sources, args.state, args.input_format)
    if report is None:
        print("no files have arrived yet")
    else:
        report.orderBy("analysis", "rank").show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
