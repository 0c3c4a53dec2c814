"""Command line: run a pipeline, a stream or one job.

    spark-submit starloom/__main__.py load-staging --landing L --store S
    spark-submit starloom/__main__.py build-star --store S --catalog TABLES_DIR
    spark-submit starloom/__main__.py build-marts --store S --catalog TABLES_DIR
    spark-submit starloom/__main__.py csv-to-marts --landing L --store S --catalog TABLES_DIR
    spark-submit starloom/__main__.py stream-staging --landing L --out DIR --checkpoint DIR
    spark-submit starloom/__main__.py stream-monthly --landing L --store S --checkpoint DIR
    spark-submit starloom/__main__.py job NAME --tables TABLES_DIR --out DIR

``--store`` is a table store folder (see ``starloom.sources.store``); the
catalog is read from ``<TABLES_DIR>/table_columns.parquet``. ``job`` runs any
function of ``starloom.jobs`` on a tables folder and writes its result as
Parquet to ``--out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starloom import jobs
from starloom.plans import loading, marts_load, star_load
from starloom.session import RECOMMENDED_CONF
from starloom.sources.catalog import Catalog
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from starloom.streaming import landing_stream


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starloom", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("load-staging", help="CSV landing folder -> staging table")
    a.add_argument("--landing", required=True)
    a.add_argument("--store", required=True)
    a = sub.add_parser("build-star", help="staging table -> checked star schema")
    a.add_argument("--store", required=True)
    a.add_argument("--catalog", required=True)
    a.add_argument("--fail-on-violation", action="store_true")
    a.add_argument("--resume", action="store_true")
    a = sub.add_parser("build-marts", help="star schema -> six sorted reports")
    a.add_argument("--store", required=True)
    a.add_argument("--catalog", required=True)
    a = sub.add_parser("csv-to-marts", help="the whole chain, then row counts")
    a.add_argument("--landing", required=True)
    a.add_argument("--store", required=True)
    a.add_argument("--catalog", required=True)
    a = sub.add_parser("stream-staging", help="keep staging current as files land")
    a.add_argument("--landing", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--once", action="store_true", help="process what is there, then stop")
    a = sub.add_parser("stream-monthly", help="keep the monthly report current")
    a.add_argument("--landing", required=True)
    a.add_argument("--store", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--once", action="store_true")
    a = sub.add_parser("job", help="run one job on a tables folder")
    a.add_argument("name", choices=_job_names())
    a.add_argument("--tables", required=True)
    a.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"starloom {args.command}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    store = TableStore(spark, args.store) if getattr(args, "store", None) else None

    if args.command == "load-staging":
        loading.load_staging(spark, args.landing, store)
    elif args.command == "build-star":
        star_load.build_star(
            store.read(loading.STAGING_TABLE),
            store,
            read_table(spark, args.catalog, "table_columns"),
            on_violation="fail" if args.fail_on_violation else "report",
            resume=args.resume,
        )
    elif args.command == "build-marts":
        star = {name: store.read(name) for name in star_load.STAR_WRITE_ORDER}
        catalog = Catalog.from_frame(read_table(spark, args.catalog, "table_columns"))
        marts_load.build_marts(star, store, catalog).show(truncate=False)
    elif args.command == "csv-to-marts":
        loading.csv_to_marts(
            spark, args.landing, store, read_table(spark, args.catalog, "table_columns")
        ).show(truncate=False)
    elif args.command == "stream-staging":
        landing_stream.start_staging_stream(
            spark, args.landing, args.out, args.checkpoint, available_now=args.once
        ).awaitTermination()
    elif args.command == "stream-monthly":
        landing_stream.start_monthly_stream(
            spark, args.landing, store, args.checkpoint, available_now=args.once
        ).awaitTermination()
    elif args.command == "job":
        getattr(jobs, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
