"""Command line: run one job over a tables folder and write its result.

    python -m casewise clean-logs   --tables DIR --out DIR
    python -m casewise clean-tickets --tables DIR --out DIR
    python -m casewise land-tickets --tables DIR --out DIR --cursor DIR [--through YYYY-MM-DD]
    python -m casewise land-logs    --tables DIR --out DIR --cursor DIR [--through YYYY-MM-DD]
    python -m casewise report NAME  --tables DIR --out DIR

``report`` writes any ``run_<NAME>`` result of :mod:`casewise.plans.reports`
or :mod:`casewise.plans.audits` as Parquet into a new folder (an existing one is
an error, never replaced). Landing jobs start their cursor
from the tables folder's ``ingest_cursor`` when ``--cursor`` does not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="casewise", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("clean-logs", "clean-tickets", "land-tickets", "land-logs"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--out", required=True)
        if name.startswith("land"):
            s.add_argument("--cursor", required=True)
            s.add_argument("--through", type=dt.date.fromisoformat)
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    return p


def _cursor_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run the job named in ``argv``; return a one-line summary."""
    from casewise.plans import audits, ingest, log_cleaning, reports, ticket_cleaning
    from casewise.session import build_session
    from casewise.sources.tables import read_table

    args = _parser().parse_args(argv)
    spark = spark or build_session("casewise-cli")
    if args.job == "clean-logs":
        log_cleaning.write_cleaned_logs(log_cleaning.read_uploads(spark, args.tables), args.out)
        return f"cleaned log files written to {args.out}"
    if args.job == "clean-tickets":
        results = ticket_cleaning.clean_ticket_frame(spark, read_table(spark, args.tables, "ticket_rows"),
                                                     f"{args.out}/tickets", f"{args.out}/quality")
        rows = {r.rule: r.observed for r in results.collect()}
        return f"{rows.get('RowCount', 0)} cleaned tickets written to {args.out}/tickets"
    if args.job in ("land-tickets", "land-logs"):
        if not _cursor_exists(spark, args.cursor):
            ingest.init_cursor(spark, read_table(spark, args.tables, "ingest_cursor"), args.cursor)
        if args.job == "land-tickets":
            source = read_table(spark, args.tables, "ticket_rows")
            result = (ingest.land_ticket_days_through(spark, source, args.out, args.cursor, args.through)
                      if args.through else ingest.land_ticket_day(spark, source, args.out, args.cursor))
        else:
            uploads = log_cleaning.read_uploads(spark, args.tables)
            result = ingest.land_log_days(spark, uploads, args.out, args.cursor, args.through)
        return f"landed {result.rows} rows; {result.dataset} cursor at {result.cursor}"
    runner = getattr(reports, f"run_{args.name}", None) or getattr(audits, f"run_{args.name}", None)
    if runner is None:
        raise SystemExit(f"unknown report {args.name!r}")
    runner(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return f"{args.name} written to {args.out}"


if __name__ == "__main__":
    print(main())
    SparkSession.builder.getOrCreate().stop()
