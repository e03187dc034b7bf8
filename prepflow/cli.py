"""Command-line entry point: run the ETL, or one stage of it, by name.

    spark-submit -m prepflow.cli Pipeline --extract-path IN --load-path OUT
    python -m prepflow.cli Extract   --extract-path IN --stage-output RAW
    python -m prepflow.cli Transform --stage-input RAW --stage-output DONE
    python -m prepflow.cli Load      --stage-input DONE --load-path OUT

``--load-table database.table`` with ``--table-location`` loads into an
external catalog table instead of a folder.  The run name is checked before
any work; any error ends the process with a non-zero exit status and a
message.  When a Spark session is already running it is used and left
running.
"""

from __future__ import annotations

import argparse
import sys

RUN_NAMES = ("Pipeline", "Extract", "Transform", "Load")


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="prepflow", description="Recipe feed ETL on Spark.")
    p.add_argument("run", help="one of: " + ", ".join(RUN_NAMES))
    p.add_argument("--extract-path", action="append", help="JSON Lines file, folder or URL (repeatable)")
    p.add_argument("--raw-path", help="new folder that keeps the fetched bodies of URLs as received")
    p.add_argument("--fetched-schemes", default="http,https,ftp", help="comma-separated schemes of paths to fetch as URLs")
    p.add_argument("--timeout", type=float, default=30.0, help="seconds to wait for an answer of a URL")
    p.add_argument("--view", default="recipes", help="SQL view name for the raw records")
    p.add_argument("--load-path", help="Parquet folder to append to")
    p.add_argument("--load-table", help="catalog table database.table to append to")
    p.add_argument("--table-location", help="storage location of the catalog table")
    p.add_argument("--partitions", default="difficulty", help="comma-separated partition columns; empty for none")
    p.add_argument("--run-date", help="run date yyyy-MM-dd (default: today's session date)")
    p.add_argument("--on-invalid", default="error", choices=("error", "null"))
    p.add_argument("--keyword", help="keep only recipes whose ingredients contain this keyword")
    p.add_argument("--stage-input", help="stored input of a single Transform or Load stage")
    p.add_argument("--stage-output", help="where a single Extract or Transform stage stores its result")
    return p


def _names(text: str) -> list[str]:
    return [c.strip() for c in text.split(",") if c.strip()]


def _require(value, flag: str, run: str):
    if not value:
        raise ValueError(f"{run} needs {flag}")
    return value


def run(args: argparse.Namespace, spark) -> None:
    from prepflow.functions.json_lines import RECIPE_SCHEMA
    from prepflow.plans.etl import extract, load, load_table, run_pipeline, run_to_catalog_table, transform
    from prepflow.session import resolve_run_date

    partitions = _names(args.partitions)
    fetching = {"raw_path": args.raw_path, "fetched_schemes": _names(args.fetched_schemes), "timeout": args.timeout}
    if args.run == "Pipeline":
        source = _require(args.extract_path, "--extract-path", args.run)
        if args.load_table:
            database, _, table = args.load_table.partition(".")
            run_to_catalog_table(
                spark,
                source,
                database,
                table,
                _require(args.table_location, "--table-location", args.run),
                run_date=args.run_date,
                on_invalid=args.on_invalid,
                partition_by=partitions,
                view_name=args.view,
                keyword=args.keyword,
                **fetching,
            )
        else:
            run_pipeline(
                spark,
                source,
                _require(args.load_path, "--load-path", args.run),
                run_date=args.run_date,
                on_invalid=args.on_invalid,
                view_name=args.view,
                partition_by=partitions,
                keyword=args.keyword,
                **fetching,
            )
    elif args.run == "Extract":
        extract(
            spark,
            _require(args.extract_path, "--extract-path", args.run),
            args.view,
            output=_require(args.stage_output, "--stage-output", args.run),
            **fetching,
        )
    elif args.run == "Transform":
        raw = spark.read.schema(RECIPE_SCHEMA).parquet(_require(args.stage_input, "--stage-input", args.run))
        out = transform(raw, resolve_run_date(spark, args.run_date), args.on_invalid, args.keyword)
        out.write.mode("errorifexists").parquet(_require(args.stage_output, "--stage-output", args.run))
    else:
        done = spark.read.parquet(_require(args.stage_input, "--stage-input", args.run))
        if args.load_table:
            database, _, table = args.load_table.partition(".")
            load_table(done, database, table, _require(args.table_location, "--table-location", args.run), partitions)
        else:
            load(done, _require(args.load_path, "--load-path", args.run), partitions)


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run by name; returns the process exit status (0 on success)."""
    parser = build_parser()
    try:
        args = parser.parse_args(argv)
    except SystemExit as exc:
        return int(exc.code or 2)
    if args.run not in RUN_NAMES:
        print(f"prepflow: unknown run name {args.run!r}; expected one of {', '.join(RUN_NAMES)}", file=sys.stderr)
        return 2
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"prepflow-{args.run}").getOrCreate()
    try:
        run(args, spark)
    except Exception as exc:
        print(f"prepflow: {args.run} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
