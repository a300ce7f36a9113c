"""Command line: ``python -m cadenza <command> ...``.

Commands:

* ``load SOURCE DEST``: the reset command; rebuild every clean table (and
  the check reports) under DEST from the raw tables under SOURCE.
* ``close ROOT LEDGERS --month M --run-id R``: the monthly close; check the
  inputs, compute the run's postings and write them under LEDGERS. Rerun
  with the same run id to replace the run, with a new one to add to it.
* ``apply ROOT LEDGERS``: add every run's postings to the ledger history of
  ROOT and write the three ledgers under LEDGERS.
* ``report ROOT OUT``: write the financial report (every party and grain).
* ``change ACTION ROOT OUT --table T --input ROWS``: a bulk change to one
  table, from a Parquet file of rows: ``append`` (new rows), ``delete``
  (keys), ``update`` (keys and the columns to set), ``increment`` (keys and
  ``delta``, with ``--column``) or ``rekey`` (``old, new``). Every changed
  table is written under OUT; the statuses or counts are printed.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from cadenza.plans import changes, close, reports
from cadenza.session import build_session
from cadenza.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="rebuild every clean table from the raw tables")
    load.add_argument("source")
    load.add_argument("dest")
    run = sub.add_parser("close", help="close a month into the postings table")
    run.add_argument("root")
    run.add_argument("ledgers")
    run.add_argument("--month", required=True)
    run.add_argument("--run-id", required=True)
    run.add_argument("--no-fees", action="store_true", help="post only the outgoing money")
    apply = sub.add_parser("apply", help="write the ledgers: history plus every run's postings")
    apply.add_argument("root")
    apply.add_argument("ledgers")
    report = sub.add_parser("report", help="write the financial report")
    report.add_argument("root")
    report.add_argument("out")
    change = sub.add_parser("change", help="apply a bulk change to one table")
    change.add_argument("action", choices=["append", "delete", "update", "increment", "rekey"])
    change.add_argument("root")
    change.add_argument("out")
    change.add_argument("--table", required=True)
    change.add_argument("--input", required=True, help="Parquet file or folder of change rows")
    change.add_argument("--column", help="counter column, for increment")
    args = parser.parse_args(argv)

    running = SparkSession.getActiveSession()
    spark = build_session(args.master, app_name=f"cadenza-{args.command}")
    if args.command == "load":
        summary = changes.load_catalogue(spark, args.source, args.dest)
        print(json.dumps([row.asDict() for row in summary.collect()]))
    elif args.command == "close":
        postings = close.run_close(spark, args.root, args.ledgers, args.month, args.run_id, include_fees=not args.no_fees)
        totals = postings.groupBy("ledger").count().collect()
        print(json.dumps({row["ledger"]: row["count"] for row in totals}))
    elif args.command == "apply":
        balances = close.ledger_balances(Tables(spark, args.root)["ledger_entries"], close.read_postings(spark, args.ledgers))
        print(close.write_ledgers(balances, args.ledgers))
    elif args.command == "report":
        reports.financial_report(spark, args.root).write.mode("overwrite").parquet(args.out)
        print(args.out)
    elif args.command == "change":
        print(json.dumps(run_change(spark, args)))
    if running is None:
        spark.stop()


def run_change(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run one bulk change and summarise it: rows per status, rows renamed, or rows written."""
    rows = spark.read.parquet(args.input)
    if args.action in ("append", "delete"):
        job = changes.append_to_table if args.action == "append" else changes.delete_from_table
        statuses = job(spark, args.root, args.table, rows, args.out)
        return {r["status"]: r["count"] for r in statuses.groupBy("status").count().collect()}
    if args.action == "rekey":
        counts = changes.rekey_table(spark, args.root, args.table, rows, args.out)
        return {f"{r['table_name']}.{r['column_name']}": r["rows_changed"] for r in counts.collect()}
    if args.action == "update":
        written = changes.update_table(spark, args.root, args.table, rows, args.out)
    else:
        if not args.column:
            raise SystemExit("increment needs --column")
        written = changes.increment_table(spark, args.root, args.table, args.column, rows, args.out)
    return {"rows": written.count()}


if __name__ == "__main__":
    main()
