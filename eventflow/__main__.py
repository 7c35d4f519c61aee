"""Command line: list the jobs, or run one over a folder of tables.

    python -m eventflow list
    python -m eventflow run event_window_summary --base /data/tables --out /data/out/summary
    python -m eventflow run top_words --base /data/tables --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    """Every job of ``eventflow.plans``: public functions of ``(spark, base)`` whose other
    parameters, if any, have defaults."""
    from eventflow.plans import cells, feed, pairs, service, text, topic
    found = {}
    for module in (feed, pairs, text, topic, cells, service):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "base"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "noop"])
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: a local session")
    args = parser.parse_args(argv)

    found = jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in found:
        print(f"unknown job {args.job!r}; see 'python -m eventflow list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from eventflow.session import local_session
    spark = SparkSession.getActiveSession()
    if spark is None:
        # under spark-submit the master comes from the submission; alone, run locally
        spark = SparkSession.builder.master(args.master).getOrCreate() if args.master else local_session()
    df = found[args.job](spark, args.base)
    if args.show:
        df.show(args.show, truncate=False)
    elif args.format == "noop":
        df.write.format("noop").mode("overwrite").save()
    elif args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        print("give --out, --show or --format noop", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
