"""Command line: run the warehouse jobs with spark-submit or python -m.

    python -m reelhouse refresh --inputs /data/delivery --root /warehouse/movies --name movies
    python -m reelhouse query report_top_movies --inputs /data/delivery --out /exports/top_movies
    python -m reelhouse load-raw tags /landing/tags.csv --root /warehouse/movies --name movies
    python -m reelhouse export --root /warehouse/movies --url jdbc:mysql://db/ml --user ml \
        --password-env ML_DB_PASSWORD --reports all

``query`` runs any job of ``reelhouse.jobs`` by name and either shows the
result or writes it as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from reelhouse import jobs
from reelhouse.plans.reports import REPORTS
from reelhouse.session import use_utc
from reelhouse.sources.jdbc import export_reports, select_reports
from reelhouse.sources.raw import RAW_LAYOUTS, load_raw
from reelhouse.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="rebuild and store every layer from the four inputs")
    refresh.add_argument("--inputs", required=True, help="folder with ratings/tags/movies/links .parquet")
    refresh.add_argument("--root", required=True, help="warehouse folder (shared storage)")
    refresh.add_argument("--name", default="reelhouse", help="prefix of the layer databases")

    query = sub.add_parser("query", help="run one job and show or store its result")
    query.add_argument("job", help="name of a function in reelhouse.jobs, e.g. report_top_users")
    query.add_argument("--inputs", required=True)
    query.add_argument("--out", help="write the result here as Parquet instead of showing it")

    raw = sub.add_parser("load-raw", help="append a delivered CSV file to the raw layer")
    raw.add_argument("feed", choices=sorted(RAW_LAYOUTS))
    raw.add_argument("path")
    raw.add_argument("--root", required=True)
    raw.add_argument("--name", default="reelhouse")
    raw.add_argument("--escape", default='"', help="quote escape character: '\"' (default) or '\\\\'")

    export = sub.add_parser("export", help="publish stored reports to a JDBC serving database")
    export.add_argument("--root", required=True, help="warehouse folder holding the stored reports")
    export.add_argument("--url", required=True, help="JDBC URL of the serving database")
    export.add_argument("--user", required=True)
    export.add_argument("--password-env", required=True, help="environment variable holding the password")
    export.add_argument("--driver", help="JDBC driver class, if the URL does not imply it")
    export.add_argument("--reports", nargs="+", default=["all"], help=f"'all' or names from {', '.join(REPORTS)}")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = use_utc(SparkSession.builder.appName(f"reelhouse-{args.command}").getOrCreate())
    if args.command == "refresh":
        jobs.warehouse_refresh(spark, args.inputs, Warehouse(spark, args.root, args.name)).show(100, False)
    elif args.command == "query":
        result = getattr(jobs, args.job)(spark, args.inputs)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, False)
    elif args.command == "load-raw":
        load_raw(Warehouse(spark, args.root, args.name), args.feed, args.path, args.escape).groupBy().count().show()
    else:
        names = select_reports(args.reports[0] if args.reports == ["all"] else args.reports)
        warehouse = Warehouse(spark, args.root)
        props = {"user": args.user, "password": os.environ[args.password_env]}
        if args.driver:
            props["driver"] = args.driver
        stored = {name: warehouse.read("ads", name) for name in names}
        export_reports(spark, stored, args.url, props, names).show()


if __name__ == "__main__":
    main()
