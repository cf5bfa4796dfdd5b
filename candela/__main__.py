"""Command line: run one job over a table folder and show or save its result.

    python -m candela daily_total_traded_value /data/prices --show 20
    python -m candela ticker_report_card /data/prices --out /reports/card.parquet
    python -m candela feed_to_bars_stream /data/prices --master local[8]

Spark settings (memory, ``spark.checkpoint.dir``, ...) are passed with
``--conf key=value``. On a cluster, call the jobs from your own application
submitted with ``spark-submit``; every job is a function of (spark, folder).
"""

from __future__ import annotations

import argparse
import inspect

from candela.plans import jobs
from candela.session import build_session
from candela.streaming import feed_stream


def _job_table() -> dict:
    found = {}
    for module in (jobs, feed_stream):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    table = _job_table()
    parser = argparse.ArgumentParser(prog="candela", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("folder", help="folder holding bars.parquet, bar_updates.parquet, ...")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"candela-{args.job}", conf)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
