"""Run one warehouse job from the command line.

    python -m marquee marts.top_factor_ranking /path/to/staged/tables [--output /path/to/result]
        [--master local[8]] [--show 20]

The job is ``marquee.plans.<module>.<function>``, called with the session and
the folder of staged input tables. Without ``--output`` the first rows are
printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from marquee.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function below marquee.plans, e.g. marts.genre_revenues")
    parser.add_argument("folder", help="folder holding the staged input tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"marquee.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
