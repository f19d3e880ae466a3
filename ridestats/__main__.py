"""Run one job from the command line.

    python -m ridestats JOB INPUT_FOLDER [--out PATH] [--format parquet|csv|json] [--show N]
        [--param NAME=VALUE ...]

INPUT_FOLDER holds the input tables as Parquet (trip_rows.parquet, ...). The
result is written to --out when given, otherwise its first rows are shown.
Use ``python -m ridestats --list`` for the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ridestats.plans import fetching, jobs, landing, loads, planning, remote, stored, streams
from ridestats.session import build_session

_MODULES = [jobs, landing, loads, planning, stored, streams, remote, fetching]


def available_jobs() -> dict:
    """Public job functions taking (spark, tables, ...) from the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            if names[:2] == ["spark", "tables"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridestats", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing input folder; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    signature = inspect.signature(registry[args.job]).parameters
    for key, value in params.items():
        default = signature[key].default if key in signature else None
        if isinstance(default, (int, float)):
            params[key] = type(default)(value)
    spark = build_session(f"ridestats-{args.job}")
    result = registry[args.job](spark, args.tables, **params)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
