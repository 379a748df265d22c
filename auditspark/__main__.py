"""Command line: list the reports, or run one over a data folder.

    python -m auditspark list
    python -m auditspark run report_last_status --data /data/control --out /out/last_status
    spark-submit -m auditspark run case_lifecycle --data s3://bucket/control --out s3://bucket/out/cases

The result is written as Parquet (or CSV with ``--format csv``, using the
exact round-trip options of :mod:`auditspark.sinks.csv`).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from auditspark.jobs import access, actions, cases, catalog, exports, follow_up, logs, publishing, upkeep


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the library, by name."""
    jobs = {}
    for module in (actions, cases, catalog, access, logs, exports, follow_up, publishing, upkeep):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="auditspark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with one Parquet dataset per table")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--root", default=None, help="folder for the files that the job itself keeps; default: a fresh one")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--master", default=None, help="Spark master; default: the one spark-submit sets")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown report {args.job!r}; see 'list'")

    settings = {}
    if args.root:
        if "output_root" not in inspect.signature(jobs[args.job]).parameters:
            parser.error(f"{args.job} keeps no files of its own")
        settings["output_root"] = args.root

    from auditspark.session import build_session
    from auditspark.sinks.csv import write_csv

    spark = build_session(args.master, f"auditspark-{args.job}")
    result = jobs[args.job](spark, args.data, **settings)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
