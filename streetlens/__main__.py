"""Run one job from the command line.

    spark-submit --py-files streetlens.zip -m streetlens JOB DATA_DIR [--out PATH] [--show N] [key=value ...]
    spark-submit --py-files streetlens.zip -m streetlens --kafka BROKERS TABLES_DIR
    python -m streetlens --list

``key=value`` pairs become keyword parameters of the job (dates as YYYY-MM-DD,
times as "YYYY-MM-DD HH:MM:SS", numbers as numbers).  With ``--out`` the result
is written as Parquet; otherwise the first rows are shown.  ``--kafka`` starts both
live streams and runs until one fails or the command is stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from streetlens import jobs
from streetlens.streaming.live import run_from_kafka


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def parse_value(text: str):
    for parse in (int, float):
        try:
            return parse(text)
        except ValueError:
            pass
    for fmt, kind in (("%Y-%m-%d %H:%M:%S", "datetime"), ("%Y-%m-%d", "date")):
        try:
            value = dt.datetime.strptime(text, fmt)
            return value if kind == "datetime" else value.date()
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streetlens", description="Run one streetlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("params", nargs="*", help="key=value parameters of the job")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TABLES_DIR"), help="run both live streams from Kafka into this folder")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.kafka:
        from pyspark.sql import SparkSession

        run_from_kafka(SparkSession.builder.appName("streetlens-live").getOrCreate(), *args.kafka)
        return 0
    if not args.job or not args.data_dir or args.job not in job_names():
        parser.error(f"give a job ({', '.join(job_names()[:5])}, ...) and a data folder")
    params = dict(p.split("=", 1) for p in args.params)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"streetlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
