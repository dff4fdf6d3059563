"""Run one job from the command line.

    spark-submit --py-files adlens.zip --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        adlens/__main__.py text.role_keywords /data/adlens --out /data/reports/role_keywords

    python -m adlens classifieds.classifieds_sector_report /data/adlens --show 20

The job is named as ``<module>.<function>`` below ``adlens.plans``; it is
called with the session and the table folder.  With ``--out`` the result is
written as Parquet; otherwise ``--show`` rows are printed.

Daily runs take the day with ``--run-date`` (today, unless given) and keep
their tables in ``--store``, so that each run goes on from the last one:

    python -m adlens pipelines.job_board_daily_update /data/adlens --store /data/store
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from adlens.session import get_spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adlens")
    parser.add_argument("job", help="<module>.<function> below adlens.plans, e.g. text.role_keywords")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(),
                        help="day of the run, as yyyy-mm-dd; today by default")
    parser.add_argument("--store", help="folder of the maintained tables; a new one for each run by default")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"adlens.plans.{module_name}"), func_name)
    taken = inspect.signature(job).parameters
    if args.store and "store_root" not in taken:
        parser.error(f"{args.job} maintains no tables, so it takes no --store")
    given = {"run_date": args.run_date, "store_root": args.store}
    spark = get_spark()
    df = job(spark, args.root, **{name: value for name, value in given.items() if name in taken})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
