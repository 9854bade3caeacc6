"""Command line for the warehouse jobs, meant for ``spark-submit``.

    python -m shelfwise build    SOURCES TARGET      write every model into TARGET
    python -m shelfwise test     SOURCES TARGET      build with tests; skip downstream of failures
    python -m shelfwise gate     SOURCES DEV PROD    build and test in DEV, promote to PROD if clean
    python -m shelfwise audit    SOURCES TARGET      the four reconciliation checks of TARGET's stored facts
    python -m shelfwise load     SOURCES STATE       incremental item fact: one run per new extract
    python -m shelfwise snapshot SOURCES STATE       product history: one run per new extract

Each command prints its result table and exits with status 1 when a test or
check fails, so a scheduler can stop the pipeline there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, extra in [
        ("build", ["target"]),
        ("test", ["target"]),
        ("gate", ["dev", "prod"]),
        ("audit", ["target"]),
        ("load", ["state"]),
        ("snapshot", ["state"]),
    ]:
        cmd = sub.add_parser(name)
        cmd.add_argument("sources")
        for arg in extra:
            cmd.add_argument(arg)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfwise-{args.command}").getOrCreate()

    from shelfwise.plans import checks, history, loads, warehouse

    if args.command == "build":
        warehouse.build_warehouse(spark, args.sources, args.target).show(50, truncate=False)
        return 0
    if args.command == "test":
        outcome = warehouse.build_and_test_into(spark, args.sources, args.target)
        spark.createDataFrame(outcome.rows, warehouse.REPORT_SCHEMA).show(50, truncate=False)
        return 0 if outcome.ok else 1
    if args.command == "gate":
        found = warehouse.release(spark, args.sources, args.dev, args.prod)
        warehouse.gate_report(spark, found).show(truncate=False)
        return 0 if found.promoted else 1
    if args.command == "audit":
        report = checks.audit_target(spark, args.sources, args.target).collect()
        spark.createDataFrame(report).show(truncate=False)
        return 0 if all(r["status"] == "OK" for r in report) else 1
    if args.command == "load":
        checks.require_source_schemas(spark, args.sources, (*checks.BUILD_SOURCES, "order_item_changes"))
        job = loads.ItemFactJob(spark, args.sources, args.state)
        job.replay()
        job.run_log().orderBy("extracted_at").show(50, truncate=False)
        return 0
    checks.require_source_schemas(spark, args.sources, ("product_extracts",))
    job = history.ProductHistory(spark, args.state)
    extracts = history.read_source(spark, args.sources, "product_extracts")
    done = {r["note"]["as_of"] for r in job.store.history(history.HISTORY_TABLE)}
    for when in history.extract_times(extracts):
        if when.isoformat() not in done:
            job.run(history.extract_at(extracts, when), when)
    job.run_log().orderBy(F.col("extracted_at")).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
