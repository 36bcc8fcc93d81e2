"""Command-line entry for scheduled runs: ``spark-submit -m swaplake <command> ...``.

Commands
  ingest          load folder days of landed JSON into bronze
  backfill        ingest a range of days, optionally resuming a stopped run
  refresh-silver  merge bronze (all or some days) into silver, then refresh gold
  report          run a report over a folder of Parquet tables and write it
  cluster         rewrite a named table clustered by one column
  zorder          rewrite a named table z-ordered by several columns
  compact         compact a partitioned Parquet folder in place
  stream-bronze   append landed files to bronze as they arrive
  stream-silver   merge landed files into silver (and gold) as they arrive
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

REPORTS = {
    "customer_rolling_7d": "activity",
    "new_customers_per_day": "activity",
    "hourly_activity": "activity",
    "customer_skew_report": "activity",
    "execution_plan_mix": "activity",
    "fee_totals_by_token": "activity",
    "network_daily_summary": "activity",
    "pool_first_hop_usage": "pools",
    "top_pools_per_day": "pools",
    "route_length_profile": "pools",
    "fill_depth_profile": "pools",
    "fill_id_reuse": "pools",
    "pool_route_components": "pools",
    "late_arrival_report": "landing_checks",
    "redelivered_records": "landing_checks",
    "corrected_records": "landing_checks",
    "quarantine_bad_records": "landing_checks",
    "silver_orphans": "landing_checks",
    "ledger_landing_drift": "landing_checks",
    "event_transaction_match": "landing_checks",
    "market_event_type_counts": "landing_checks",
    "protocol_revenue": "revenue",
    "approx_distinct_customers_daily": "sketches",
    "approx_fee_quantiles": "sketches",
    "approx_top_pools": "sketches",
    "sampled_fee_audit": "sketches",
    "customer_behavior_clusters": "segments",
}


def _days(start: str, end: str) -> list[str]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="swaplake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--day", required=True, nargs="+")

    p = sub.add_parser("backfill")
    p.add_argument("--landing", required=True)
    p.add_argument("--bronze", required=True)
    p.add_argument("--from", dest="start", required=True)
    p.add_argument("--to", dest="end", required=True)
    p.add_argument("--resume", action="store_true")

    p = sub.add_parser("refresh-silver")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--staging", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--gold")
    p.add_argument("--day", nargs="*")

    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("cluster")
    p.add_argument("--table", required=True)
    p.add_argument("--column", required=True)
    p.add_argument("--files", type=int, required=True)
    p.add_argument("--location", required=True)

    p = sub.add_parser("zorder")
    p.add_argument("--table", required=True)
    p.add_argument("--column", required=True, nargs="+")
    p.add_argument("--files", type=int, required=True)
    p.add_argument("--location", required=True)

    p = sub.add_parser("compact")
    p.add_argument("--path", required=True)
    p.add_argument("--partition-column", default="txn_date")
    p.add_argument("--rows-per-file", type=int, required=True)

    for name in ("stream-bronze", "stream-silver"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--max-files-per-trigger", type=int, default=500)
        p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
        if name == "stream-bronze":
            p.add_argument("--bronze", required=True)
        else:
            p.add_argument("--silver", required=True)
            p.add_argument("--versions", required=True)
            p.add_argument("--staging", required=True)
            p.add_argument("--quarantine", required=True)
            p.add_argument("--gold")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"swaplake-{args.command}").getOrCreate()

    if args.command == "ingest":
        from swaplake.plans.ingest import ingest_day

        print(json.dumps({d: ingest_day(spark, args.landing, d, args.bronze) for d in args.day}))
    elif args.command == "backfill":
        from swaplake.plans.ingest import backfill

        loaded = backfill(spark, args.landing, _days(args.start, args.end), args.bronze, resume=args.resume)
        print(json.dumps(loaded))
    elif args.command == "refresh-silver":
        from swaplake.plans.silver import refresh_gold, refresh_silver

        result = refresh_silver(
            spark, args.bronze, args.silver, staging_dir=args.staging, quarantine=args.quarantine,
            days=args.day or None,
        )
        if args.gold:
            refresh_gold(spark, args.silver, args.gold, None if result.merge.created else result.merge.touched)
        print(json.dumps({"touched": list(result.merge.touched), "emptied": list(result.merge.emptied),
                          "created": result.merge.created, "source_rows": result.merge.source_rows}))
    elif args.command == "report":
        import importlib

        module = importlib.import_module(f"swaplake.plans.{REPORTS[args.name]}")
        getattr(module, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command in ("cluster", "zorder"):
        from swaplake.operators import layout

        rows = spark.table(args.table)
        if args.command == "cluster":
            rows = layout.cluster_by_range(rows, args.column, args.files)
        else:
            rows = layout.zorder_by(rows, args.column, args.files)
        layout.rewrite_table(spark, args.table, rows, args.location)
    elif args.command in ("stream-bronze", "stream-silver"):
        from swaplake.streaming.landing import landing_stream

        stream = landing_stream(spark, args.landing, max_files_per_trigger=args.max_files_per_trigger)
        if args.command == "stream-bronze":
            from swaplake.streaming.bronze import start_bronze_stream

            query = start_bronze_stream(stream, args.bronze, args.checkpoint, available_now=args.available_now)
        else:
            from swaplake.streaming.silver import SilverBatchMerge, start_silver_stream

            handler = SilverBatchMerge(args.silver, args.versions, args.staging, args.quarantine, args.gold)
            query = start_silver_stream(stream, handler, args.checkpoint, available_now=args.available_now)
        query.awaitTermination()
    elif args.command == "compact":
        from swaplake.operators.layout import compact_partitions
        from swaplake.operators.partitions import read_partitioned

        rows = read_partitioned(spark, args.path, args.partition_column)
        compact_partitions(rows, args.path, args.partition_column, args.rows_per_file)


if __name__ == "__main__":
    main()
