"""Run one job from the command line: ``python -m patent_lake.run JOB TABLES_DIR``."""

from __future__ import annotations

import argparse

from patent_lake.plans.catalog import JOBS
from patent_lake.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="local cores, e.g. 8; omit under spark-submit")
    args = parser.parse_args(argv)
    if args.master:
        spark = local_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
