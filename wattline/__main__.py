"""Command line: run the nightly job or write one named query to Parquet.

    python -m wattline nightly WAREHOUSE [--as-of 2024-11-15T12:00:00+00:00] [--tz ZONE]
    python -m wattline query NAME TABLES_FOLDER OUTPUT_FOLDER

``spark-submit -m``-style launchers work the same way; the session picks up
the cluster's settings (``spark.checkpoint.dir`` must name a shared folder).
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from wattline.plans import dashboards, energy, ingest, monitoring, replication, status, summaries

NAMED_QUERIES = {
    fn.__name__: fn
    for module in (summaries, dashboards, monitoring, status, energy, ingest, replication)
    for fn in vars(module).values()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "root") and fn.__code__.co_argcount == 2
}


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="wattline")
    sub = p.add_subparsers(dest="command", required=True)
    n = sub.add_parser("nightly", help="ensure tables, ingest, refresh summaries, sync replica")
    n.add_argument("warehouse")
    n.add_argument("--as-of", type=datetime.fromisoformat,
                   default=None, help="ISO time with zone; default now")
    n.add_argument("--tz", default=None, help="summary zone; default UTC buckets")
    q = sub.add_parser("query", help="write one named query as Parquet")
    q.add_argument("name", choices=sorted(NAMED_QUERIES))
    q.add_argument("tables")
    q.add_argument("output")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    from wattline.session import build_session
    spark = build_session(app=f"wattline-{args.command}")
    if args.command == "nightly":
        from wattline.plans.maintenance import nightly_maintenance
        from wattline.sources.warehouse import Warehouse
        as_of = args.as_of or datetime.now(timezone.utc)
        nightly_maintenance(spark, Warehouse(args.warehouse), as_of, args.tz).show()
    else:
        NAMED_QUERIES[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
