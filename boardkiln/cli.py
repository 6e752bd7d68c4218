"""Command-line entry for spark-submit: refresh extracts, build boards, check published pages.

    spark-submit --py-files boardkiln.zip boardkiln/cli.py refresh --tables DIR --out DIR [--min-rows 10]
                                                                   [--extract NAME=FILE ...] [--param NAME=VALUE ...]
                                                                   [--jobs FILE]
    spark-submit --py-files boardkiln.zip boardkiln/cli.py build --tables DIR --out DIR [--build-id ID] [--only TEXT]
                                                                 [--allow-pii] [--resume]
    spark-submit --py-files boardkiln.zip boardkiln/cli.py publish --tables DIR --out DIR [--build-id ID]
    spark-submit --py-files boardkiln.zip boardkiln/cli.py rollback --tables DIR --out DIR [--build-id ID]
    spark-submit --py-files boardkiln.zip boardkiln/cli.py check --tables DIR [--out DIR]

``refresh`` writes the standard extracts, or, where ``--extract`` is given, the queries in the
named SQL files.  These read ``current_orders`` and ``members``, and values as ``:name``.
``--jobs`` runs a list of SQL extracts from a JSON file instead, each with its own parameters,
variables and row minimum; they may also read ``service_orders``, the whole change feed.

``publish`` is the regular run: it refreshes the standard extracts and publishes their boards.
``rollback`` publishes the newest sound version of every board whose newest page is broken.

Each command prints its status rows and exits with 1 when anything failed: an extract
under the row minimum, a board that did not pass, a broken audit rule or a board without a
sound version.
"""
from __future__ import annotations

import argparse
import sys
import uuid
from pathlib import Path


def pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"not NAME=VALUE: {text!r}")
    return name, value


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from boardkiln.operators.orders import METRIC_COLUMNS, current_orders
    from boardkiln.operators.publish import check_boards
    from boardkiln.plans import build as B
    from boardkiln.plans import publishing as P
    from boardkiln.plans import refresh as R
    from boardkiln.session import prepare
    from boardkiln.sources import storage
    from boardkiln.sources.tables import read_table

    p = argparse.ArgumentParser(prog="boardkiln")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--min-rows", type=int, default=10)
    r.add_argument("--start-date", default="2021-01-01")
    r.add_argument("--extract", action="append", default=[], metavar="NAME=FILE", type=pair)
    r.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", type=pair)
    r.add_argument("--jobs", metavar="FILE")
    b = sub.add_parser("build")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--build-id")
    b.add_argument("--only")
    b.add_argument("--allow-pii", action="store_true")
    b.add_argument("--resume", action="store_true")
    for name in ("publish", "rollback"):
        run = sub.add_parser(name)
        run.add_argument("--tables", required=True)
        run.add_argument("--out", required=True)
        run.add_argument("--build-id")
    c = sub.add_parser("check")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", help="output root of builds; defaults to the published_pages table")
    args = p.parse_args(argv)

    spark = prepare(SparkSession.builder.appName(f"boardkiln-{args.command}").getOrCreate())
    boards = read_table(spark, args.tables, "boards")
    if args.command == "refresh":
        out = args.out.rstrip("/")
        work = f"{out}/_staging/counted-{uuid.uuid4().hex}"
        feed, members = read_table(spark, args.tables, "service_orders"), read_table(spark, args.tables, "members")
        try:
            if args.extract or args.jobs:
                current_orders(feed, METRIC_COLUMNS, versions=False).write.parquet(work)
                specs = {name: R.SqlExtract(Path(file).read_text("utf-8"), dict(args.param), min_rows=args.min_rows)
                         for name, file in args.extract}
                views = {"current_orders": spark.read.parquet(work), "members": members, "service_orders": feed}
                res = R.custom_extracts(spark, specs | (R.load_jobs(args.jobs) if args.jobs else {}), views, out)
            else:
                res = R.refresh(spark, R.standard_extracts(spark, feed, members, work, args.start_date), out, args.min_rows)
        finally:
            storage.remove_own(spark, work)
        res.status.show(truncate=False)
        for name, error in res.errors.items():
            print(f"{name}: {error}", file=sys.stderr)
        return 1 if res.failed else 0
    if args.command == "build":
        build_id, built_at = B.now_stamp()
        res = B.build(spark, boards, read_table(spark, args.tables, "templates"),
                      read_table(spark, args.tables, "csv_files"), args.out, args.build_id or build_id,
                      built_at, allow_pii=args.allow_pii, only=args.only, resume=args.resume)
        res.status.show(1000, truncate=False)
        res.audit.show(1000, truncate=False)
        return 1 if res.failed else 0
    if args.command == "publish":
        build_id, built_at = B.now_stamp()
        res = P.refresh_and_publish(spark, read_table(spark, args.tables, "service_orders"), read_table(spark, args.tables, "members"),
                                    read_table(spark, args.tables, "templates"), args.out, args.build_id or build_id, built_at)
        res.refresh.status.show(truncate=False)
        res.pages.drop("csv_text").show(truncate=False)
        res.build.audit.show(truncate=False)
        return 1 if res.failed else 0
    if args.command == "rollback":
        restored, failed = P.rollback(spark, boards, B.read_pages(spark, args.out), args.out, args.build_id or B.now_stamp()[0])
        restored.drop("body").show(1000, truncate=False)
        return 1 if failed else 0
    pages = B.read_pages(spark, args.out) if args.out else read_table(spark, args.tables, "published_pages")
    broken = check_boards(boards, pages)
    broken.show(1000, truncate=False)
    return 0 if broken.isEmpty() else 1


if __name__ == "__main__":
    sys.exit(main())
