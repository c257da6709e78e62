"""Run a process by id from the command line (or ``spark-submit``) and write its rows.

    python -m cardinal --root /data/crm --out /out/cr CRM/campaign_results \\
        --param MONTH=202503 --param START_DAY=2025-03-10 --param END_DAY=2025-03-25 \\
        --param PROVIDER=VOXANDINA --param CALL_CENTER=VOXANDINA

A folder with ``script.sql`` and ``report.json`` in place of the id runs a report of your own and writes
each of its outputs to a folder under ``--out`` (see :mod:`cardinal.plans.scripts`).

Parameters are text, checked before any table is read (all missing names in one error) and
bound as data. The rows are written by the executors (Parquet, or the delimited-text export),
and a run record with the row count is appended to the run log.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardinal.operators.export import export_csv
from cardinal.operators.sinks import recorded_run, write_table
from cardinal.plans.reports import PROCESSES, run_report
from cardinal.plans.scripts import load_script, run_script
from cardinal.session import build_session, new_run_dir
from cardinal.sources.params import check_parameters
from cardinal.sources.tables import Tables


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    ap = argparse.ArgumentParser(prog="cardinal", description="Run a CRM process and write its result.")
    ap.add_argument("process_id", help=f"a report folder, or one of {', '.join(sorted(PROCESSES))}")
    ap.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--out", required=True, help="folder to write the result to")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="a text parameter")
    ap.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    ap.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    return ap.parse_args(list(argv))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params = dict(p.split("=", 1) for p in args.param)
    if args.process_id not in PROCESSES:
        script = load_script(args.process_id)
        spark = spark or build_session(args.master, app_name=f"cardinal {script.process_id}")
        folder = args.out if args.format == "parquet" else new_run_dir(spark, "script")
        for label, rows in run_script(spark, args.root, script, params, folder).items():
            if args.format == "csv":
                export_csv(rows, f"{args.out}/{label}", bom=False)
            print(f"{script.process_id}: {label} written to {args.out}/{label}")
        return 0
    proc = PROCESSES[args.process_id]
    check_parameters(params, proc.required)
    spark = spark or build_session(args.master, app_name=f"cardinal {args.process_id}")
    with recorded_run(spark, proc.process_id, proc.name, params, {"format": args.format}) as rec:
        rows = run_report(spark, Tables(spark, args.root), args.process_id, params)
        rec.row_count = (export_csv(rows, args.out, bom=False) if args.format == "csv"
                         else write_table(rows, args.out))
    print(f"{args.process_id}: {rec.row_count} rows written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
