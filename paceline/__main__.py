"""Run one job from the command line.

    python -m paceline list
    python -m paceline training_log /data/fitness --as_of 2025-06-30 --out /data/out/log
    python -m paceline recent_daily_stats /data/fitness --days 30 --show 30

Parameters are passed as ``--name value`` and converted to the type of the
job's default. ``--out`` writes the result as Parquet (``--format csv`` for
headed CSV); ``--show N`` prints N rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paceline.jobs import catalogue
from paceline.session import build_session


def _convert(value: str, default):
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    return value


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="python -m paceline")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder with one Parquet table per input, or of export archives")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None)
    args, extra = parser.parse_known_args(argv)
    if args.job == "list":
        for name, fn in jobs.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; try 'list'")
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    it = iter(extra)
    for flag in it:
        name = flag.lstrip("-")
        if name not in params:
            parser.error(f"{args.job} has no parameter {name!r}")
        kwargs[name] = _convert(next(it), params[name].default)
    spark = build_session(f"paceline-{args.job}", args.master)
    result = fn(spark, args.base_dir, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
