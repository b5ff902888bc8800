"""Run a job from the command line and print its result: ``python -m tickstream top_movers /data/ticker``."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickstream.plans import jobs


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickstream", description=__doc__)
    parser.add_argument("job", help="a job of tickstream.plans.jobs, for example top_movers")
    parser.add_argument("data_dir", help="the folder with the captured tables")
    parser.add_argument("--as-of-ms", type=int, help="report as of this moment (epoch ms) instead of the newest receipt")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    given = parser.parse_args(arguments)
    job = getattr(jobs, given.job, None)
    known = inspect.isfunction(job) and job.__module__ == jobs.__name__ and [*inspect.signature(job).parameters][:2] == ["spark", "data_dir"]
    if not known or given.job.startswith("_"):
        parser.error(f"there is no job {given.job}")
    options = {} if given.as_of_ms is None else {"as_of_ms": given.as_of_ms}
    if options and "as_of_ms" not in inspect.signature(job).parameters:
        parser.error(f"{given.job} does not depend on a moment")
    job(SparkSession.builder.appName(f"tickstream {given.job}").getOrCreate(), given.data_dir, **options).show(given.rows, truncate=False)


if __name__ == "__main__":
    main()
