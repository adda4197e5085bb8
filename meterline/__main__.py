"""Command line: run one named job over a table folder.

    python -m meterline list
    python -m meterline run_billing /data/tables --show 20
    python -m meterline daily_usage /data/tables --out /data/reports/daily_usage

``--out`` writes the result as Parquet into a new folder; ``--master`` picks the Spark
master (default ``local[*]``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import billing, catalog, ingestion, lifecycle, reports, streams, usage

MODULES = (billing, catalog, ingestion, lifecycle, reports, streams, usage)


def named_jobs() -> dict:
    """Every public function of the job modules taking ``(spark, root, ...)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:])
            if runnable and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error("unknown job or missing table folder; try 'list'")
    from .config import build_session

    spark = build_session(args.master)
    df = jobs[args.job](spark, args.root)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
