"""Command line: ``python -m keymend <command> ...``.

Commands:

* ``check SOURCE`` - per table: rows and missing required columns, then the symptoms
  (case variants) and what the repair would touch.
* ``log SOURCE OUT`` - write every change the repair would make to ``OUT`` (parquet).
* ``repair SOURCE TARGET`` - repair and publish a new snapshot under ``TARGET``.

``SOURCE`` holds one parquet dataset per table (``<name>.parquet``, or plain ``<name>``
with ``--suffix ''``).  ``spark.checkpoint.dir`` must name a folder all executors reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keymend.plans import checks, jobs
from keymend.plans.repair import RepairPlan, repair_store
from keymend.sources.store import check_store, load_report, read_store


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keymend", description=__doc__.splitlines()[0])
    parser.add_argument("--suffix", default=".parquet", help="file name suffix of each table")
    sub = parser.add_subparsers(dest="command", required=True)
    p_check = sub.add_parser("check", help="sizes, required columns and what the repair would touch")
    p_check.add_argument("source")
    p_log = sub.add_parser("log", help="write the change log for review")
    p_log.add_argument("source")
    p_log.add_argument("out")
    p_repair = sub.add_parser("repair", help="repair and publish a new snapshot")
    p_repair.add_argument("source")
    p_repair.add_argument("target")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"keymend-{args.command}").getOrCreate()
    tables = read_store(spark, args.source, suffix=args.suffix)
    if args.command == "check":
        load_report(tables).show(truncate=False)
        check_store(tables)
        checks.class_case_variants(tables["prop_class"]).show(truncate=False)
        checks.duplicate_impact(RepairPlan(tables)).show(truncate=False)
    elif args.command == "log":
        jobs.change_log(RepairPlan(tables)).write.mode("errorifexists").parquet(args.out)
    else:
        run, summary = repair_store(tables, args.target)
        print(f"published run {run} under {args.target}")
        summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
