"""Run lake jobs from the command line, for example under spark-submit.

    python -m lakemart land-orders --tables /data/tables --lake gs://bucket/lake
    python -m lakemart land-orders --kafka broker:9092 --lake gs://bucket/lake --every "1 minute"
    python -m lakemart land-users --tables /data/tables --lake gs://bucket/lake
    python -m lakemart land-products --tables /data/tables --lake gs://bucket/lake
    python -m lakemart land-prices --tables /data/tables --lake gs://bucket/lake
    python -m lakemart raw-to-bronze --lake gs://bucket/lake
    python -m lakemart stream-to-bronze --lake gs://bucket/lake
    python -m lakemart load-store --tables /data/tables --jdbc jdbc:postgresql://host/db \\
        --lake gs://bucket/lake
    python -m lakemart bronze-to-silver --lake gs://bucket/lake
    python -m lakemart silver-to-gold --lake gs://bucket/lake
    python -m lakemart query daily_revenue --tables /data/tables

Each command prints its report. The session comes from the environment
(spark-submit or a local default); the time zone is set to UTC.
"""

from __future__ import annotations

import argparse
import sys

from lakemart.layout import Lake
from lakemart.session import build_session


def _query(name: str):
    from lakemart.plans.catalog import QUERIES

    if name not in QUERIES:
        raise SystemExit(f"unknown query: {name}")
    return QUERIES[name]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakemart")
    parser.add_argument("command", choices=[
        "land-orders", "land-users", "land-products", "land-prices", "raw-to-bronze",
        "stream-to-bronze", "load-store", "bronze-to-silver", "silver-to-gold", "query"])
    parser.add_argument("name", nargs="?", help="query name, for the query command")
    parser.add_argument("--lake", help="lake root URI")
    parser.add_argument("--tables", help="folder of input tables")
    parser.add_argument("--kafka", help="Kafka bootstrap servers for land-orders")
    parser.add_argument("--every", help="processing-time trigger; default: run once")
    parser.add_argument("--lines-per-file", type=int, default=20,
                        help="most lines in a file that land-orders writes")
    parser.add_argument("--offsets", type=int, help="most Kafka offsets in a batch of land-orders")
    parser.add_argument("--jdbc", help="JDBC URL of the operational store for load-store")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session("lakemart")
    from lakemart.plans import landing, layers, operational
    from lakemart.sources import inputs
    from lakemart.streaming import orders as streams

    if args.command == "query":
        _query(args.name)(spark, args.tables).show(args.rows, truncate=False)
        return 0
    lake = Lake(args.lake)
    if args.command == "land-orders":
        stream = (streams.kafka_order_stream(
            spark, args.kafka, max_offsets_per_trigger=args.offsets) if args.kafka
                  else streams.table_order_stream(spark, args.tables))
        query = streams.land_order_stream(stream, lake, args.lines_per_file,
                                          processing_time=args.every)
        streams.run_to_end(query)
        return 0
    if args.command == "stream-to-bronze":
        streams.run_to_end(streams.bronze_order_stream(spark, lake, args.every))
        return 0
    if args.command == "land-users":
        report = landing.land_user_snapshots(spark, inputs.user_snapshots(spark, args.tables),
                                             lake)
    elif args.command == "land-products":
        _, report = landing.crawl_products_landing(
            spark, inputs.search_responses(spark, args.tables), lake)
    elif args.command == "land-prices":
        report = landing.price_tracker_landing(spark, inputs.price_checks(spark, args.tables),
                                               lake)
    elif args.command == "load-store":
        report = operational.load_operational_store(
            spark, inputs.db_users(spark, args.tables), inputs.db_products(spark, args.tables),
            inputs.db_carts(spark, args.tables), args.jdbc, {}, lake.quarantine("store"))
    elif args.command == "raw-to-bronze":
        report = layers.raw_to_bronze(spark, lake)
    elif args.command == "bronze-to-silver":
        report = layers.bronze_to_silver(spark, lake)
    else:
        report = layers.silver_to_gold(spark, lake)
    report.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
