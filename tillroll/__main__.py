"""Run one job over a folder of tables and write its result.

    spark-submit --py-files tillroll.zip -m tillroll shop.top_profit_product_per_month \\
        /data/landing /data/reports/top_profit --format parquet

    python -m tillroll --list

The job is named ``<module>.<function>`` from ``tillroll.jobs``.  The session comes from
the submit command (master, resources, ``spark.checkpoint.dir``); only the session time
zone is pinned to UTC when the submit command leaves it unset.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tillroll.jobs


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` job in ``tillroll.jobs``."""
    out = {}
    for mod in pkgutil.iter_modules(tillroll.jobs.__path__):
        if mod.name.startswith("_"):
            continue
        m = importlib.import_module(f"tillroll.jobs.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and not name.startswith("_") and params[:2] == [
                    "spark", "tables_dir"]:
                out[f"{mod.name}.{name}"] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, <module>.<function>")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path (see --list)")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    if not spark.conf.get("spark.sql.session.timeZone", None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
