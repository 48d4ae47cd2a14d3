"""Command line: run one job over a table folder.

    python -m tallyline daily_recon_run --tables /shared/recon/input \\
        --day 2024-01-22 --start 2024-01-01 --end 2024-01-31 --output /shared/recon/out

Prints the job's rows (up to ``--show``) after it has run. Jobs are looked up
by name in ``tallyline.plans.jobs`` and ``tallyline.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from tallyline.config import DEFAULT
from tallyline.plans import jobs
from tallyline.session import OUTPUT_DIR_CONF
from tallyline.streaming import jobs as streams


def job_names() -> list[str]:
    names = []
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ \
                    and params[:2] == ["spark", "root"]:
                names.append(name)
    return sorted(names)


def _job(name: str):
    fn = getattr(jobs, name, None) or getattr(streams, name, None)
    if fn is None or name not in job_names():
        raise SystemExit(f"unknown job {name!r}; known: {', '.join(job_names())}")
    return fn


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. daily_recon_run")
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--output", help=f"output folder (sets {OUTPUT_DIR_CONF})")
    parser.add_argument("--day", type=date.fromisoformat, help="business day")
    parser.add_argument("--start", type=date.fromisoformat, help="first day of the period")
    parser.add_argument("--end", type=date.fromisoformat, help="last day of the period")
    parser.add_argument("--partner", help="partner code of the reports")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    fn = _job(args.job)
    spark = spark or SparkSession.builder.appName(f"tallyline-{args.job}").getOrCreate()
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    changes = {k: v for k, v in (("day", args.day), ("start", args.start), ("end", args.end),
                                 ("partner", args.partner)) if v is not None}
    kwargs = {}
    if "cfg" in inspect.signature(fn).parameters:
        kwargs["cfg"] = replace(DEFAULT, **changes)
    elif changes:
        raise SystemExit(f"{args.job} takes no run parameters")
    rows = fn(spark, args.tables, **kwargs).take(args.show)
    for r in rows:
        print(r)
    return rows
