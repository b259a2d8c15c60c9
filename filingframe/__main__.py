"""Run one job from the command line and save its result.

    python -m filingframe <job> <tables_dir> <out_path> [--format parquet|csv] [--show N]
        [--set name=value ...]

``tables_dir`` holds ``sub``, ``num``, ``pre``, ``tag``, ``roster`` and ``prices`` as
``<name>.parquet``. The session comes from ``spark-submit`` or the environment;
``spark.checkpoint.dir`` should name shared storage for jobs that save tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from filingframe.plans import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def job_options(job, settings: list[str]) -> dict:
    """Keyword arguments of a job from `name=value` texts, as numbers or dates where it takes those."""
    known = inspect.signature(job).parameters
    options = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise SystemExit(f"{job.__name__} takes no {name!r}; it takes {', '.join(list(known)[2:]) or 'none'}")
        default = known[name].default
        options[name] = (dt.date.fromisoformat(value) if isinstance(default, dt.date)
                         else type(default)(value) if isinstance(default, int | float) else value)
    return options


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="filingframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("out_path")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", nargs="*", default=[], metavar="name=value", help="parameters of the job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"filingframe-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir, **job_options(known[args.job], args.set))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out_path)
    else:
        writer.parquet(args.out_path)
    if args.show:
        spark.read.format(args.format).option("header", True).load(args.out_path).show(args.show)


if __name__ == "__main__":
    main()
