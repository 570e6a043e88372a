"""Command line: `python -m arrivals_mart <command> ...`, or on a cluster
`spark-submit --py-files arrivals_mart.zip arrivals_mart/__main__.py <command> ...`.

Commands:
  build     build, write and gate the star schema from the raw Parquet tables
  load      build it from delivered files: JSON Lines arrivals and the two CSV sheets
  refresh   rebuild chosen months of a month-partitioned fact
  deliver   merge delivered arrival files into a record table and update its fact
  publish   build and check the warehouse, then write the reports on its main questions
  query     run one job on the raw Parquet tables and write its result
  reports   compute reports from a written warehouse and write them
  sql       run a SQL statement over a written warehouse (views immigration_data,
            us_states, temperature_us_states) and write its result
  stream    keep the fact (or the monthly totals) current from a folder of arrival files
  list      print the job names
"""

from __future__ import annotations

import argparse
import inspect
import sys

from arrivals_mart import jobs


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def _period(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arrivals_mart", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="build, write and gate the star schema")
    build.add_argument("--raw", required=True, help="folder holding the three raw Parquet tables")
    build.add_argument("--out", required=True, help="output root of the warehouse")
    build.add_argument(
        "--refreshable", action="store_true",
        help="lay the fact out as arrival_year=/arrival_month=/state= so single months can be refreshed",
    )

    load = sub.add_parser("load", help="build the star schema from delivered files")
    load.add_argument("--arrivals-json", required=True)
    load.add_argument("--demographics-csv", required=True)
    load.add_argument("--temperatures-csv", required=True)
    load.add_argument("--out", required=True)

    refresh = sub.add_parser("refresh", help="rebuild chosen months of the fact")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--fact", required=True, help="fact folder laid out arrival_year=/arrival_month=/state=")
    refresh.add_argument("--period", required=True, action="append", type=_period, help="YYYY-MM, repeatable")

    deliver = sub.add_parser("deliver", help="merge delivered files into a record table and its fact")
    deliver.add_argument("--arrivals-json", required=True, help="folder of the delivered JSON Lines files")
    deliver.add_argument("--demographics", required=True, help="city demographics Parquet table, for the states")
    deliver.add_argument("--store", required=True, help="root of the record table and the fact; made if absent")

    publish = sub.add_parser("publish", help="build and check the warehouse, then write its main reports")
    publish.add_argument("--raw", required=True)
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--out", required=True, help="reports root")

    query = sub.add_parser("query", help="run one job and write its result")
    query.add_argument("name", choices=_job_names())
    query.add_argument("--raw", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    reports = sub.add_parser("reports", help="reports from a written warehouse")
    reports.add_argument("--warehouse", required=True, help="output root of a build")
    reports.add_argument("--out", required=True)
    reports.add_argument("--name", action="append", help="report name, repeatable; all by default")

    sql = sub.add_parser("sql", help="SQL over a written warehouse")
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("--out", required=True)
    sql.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    stream = sub.add_parser("stream", help="stream arrival files into the fact or the monthly totals")
    stream.add_argument("target", choices=["fact", "monthly"])
    stream.add_argument("--incoming", required=True, help="folder where arrival files land")
    stream.add_argument("--demographics", required=True, help="city demographics Parquet table, for the states")
    stream.add_argument("--out", required=True, help="fact folder or monthly totals table")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--format", default="json", choices=["json", "parquet"], help="format of the arrival files")
    stream.add_argument("--files-per-batch", type=int, default=1)
    stream.add_argument("--every", default=None, help="trigger interval, e.g. '10 minutes'; default: process what is there and stop")

    sub.add_parser("list", help="print the job names")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    from pyspark.sql import SparkSession

    from arrivals_mart.operators.dimensions import build_states
    from arrivals_mart.plans import warehouse
    from arrivals_mart.sources import csv_files, json_lines, tables

    spark = SparkSession.builder.appName(f"arrivals_mart {args.command}").getOrCreate()
    if args.command == "build":
        layout = warehouse.REFRESHABLE_FACT_PARTITIONS if args.refreshable else warehouse.DEFAULT_FACT_PARTITIONS
        report = warehouse.build_star_schema(
            spark,
            tables.read_arrivals(spark, args.raw),
            tables.read_demographics(spark, args.raw),
            tables.read_temperatures(spark, args.raw),
            args.out,
            fact_partitions=layout,
        )
        report.show(truncate=False)
    elif args.command == "load":
        report = warehouse.build_star_schema(
            spark,
            json_lines.read_arrival_json(spark, args.arrivals_json),
            csv_files.read_demographics_csv(spark, args.demographics_csv),
            csv_files.read_temperatures_csv(spark, args.temperatures_csv),
            args.out,
        )
        report.show(truncate=False)
    elif args.command == "refresh":
        states = build_states(tables.read_demographics(spark, args.raw))
        rows = warehouse.refresh_arrival_months(spark, tables.read_arrivals(spark, args.raw), states, args.fact, args.period)
        print(f"{rows.count()} rows in the refreshed months")
    elif args.command == "deliver":
        from arrivals_mart import schemas
        from arrivals_mart.plans.deliveries import apply_delivery
        from arrivals_mart.sources.parquet_tables import read_table

        delivery = json_lines.read_arrival_json(spark, args.arrivals_json, schemas.RAW_ARRIVALS)
        states = build_states(read_table(spark, args.demographics, schemas.CITY_DEMOGRAPHICS))
        print(f"{len(apply_delivery(spark, delivery, states, args.store))} months of the fact updated")
    elif args.command == "publish":
        from arrivals_mart.plans.reports import publish_warehouse

        raw = (read(spark, args.raw) for read in (tables.read_arrivals, tables.read_demographics, tables.read_temperatures))
        publish_warehouse(spark, *raw, args.warehouse, args.out).show(truncate=False)
    elif args.command == "reports":
        from arrivals_mart.plans.reports import publish_reports

        print("\n".join(publish_reports(spark, args.warehouse, args.out, args.name)))
    elif args.command == "stream":
        from arrivals_mart import schemas
        from arrivals_mart.sources.parquet_tables import read_table
        from arrivals_mart.streaming import fact_stream, monthly_stream

        states = build_states(read_table(spark, args.demographics, schemas.CITY_DEMOGRAPHICS))
        incoming = fact_stream.arrival_file_stream(
            spark, args.incoming, files_per_batch=args.files_per_batch, file_format=args.format
        )
        start = fact_stream.start_fact_stream if args.target == "fact" else monthly_stream.start_monthly_stream
        query = start(incoming, states, args.out, args.checkpoint, available_now=args.every is None,
                      processing_time=args.every)
        query.awaitTermination()
    elif args.command in ("query", "sql"):
        if args.command == "sql":
            from arrivals_mart.plans.reports import Warehouse

            Warehouse(spark, args.warehouse).register_views()
            result = spark.sql(args.statement)
        else:
            result = getattr(jobs, args.name)(spark, args.raw)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
