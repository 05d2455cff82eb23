"""Command line: ``python -m terrastat list`` or
``python -m terrastat run JOB --data DIR [--out PATH --format parquet|csv|json] [--param k=v]``.

Without ``--out`` the first rows are printed; with it the whole result is written by Spark to
that path, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .plans import load, matching, options, overview, reports, sites, sketches, staff
from .session import build_session
from .sinks.export import export_csv, export_json


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def _param(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


def _typed(name: str, params: dict[str, str]) -> dict[str, object]:
    """Parameters as the job declares them: numbers, comma-separated lists of ids, or text."""
    declared: dict[str, inspect.Parameter] = {}
    # A job may pass its parameters on to the report of the same name.
    for owner in (overview, sites, staff, reports, options, load, matching, sketches, jobs):
        if callable(function := getattr(owner, name, None)):
            declared.update(inspect.signature(function).parameters)
    out: dict[str, object] = {}
    for key, value in params.items():
        kind = str(declared[key].annotation) if key in declared else "str"
        if key.endswith("_ids"):
            out[key] = [int(v) for v in value.split(",")]
        elif "str" in kind:
            out[key] = value
        elif "float" in kind:
            out[key] = float(value)
        else:
            out[key] = int(value)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="terrastat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the whole result here instead of printing")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--param", action="append", default=[], type=_param,
                     help="job parameter as key=value (repeatable)")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return
    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    df = job(spark, args.data, **_typed(args.job, dict(args.param)))
    if args.out is None:
        df.show(50, truncate=False)
    elif args.format == "csv":
        export_csv(df, args.out)
    elif args.format == "json":
        export_json(df, args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
