"""Run a whole training job from the command line.

    spark-submit canopy/plans/cli.py --job a --tables /data/tables --out /shared/out/job_a

``--tables`` holds ``<table>.parquet`` for the source tables; ``--out``
receives the model and the reports.  The session's ``spark.checkpoint.dir``
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--job", choices=["a", "b"], required=True)
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet files")
    parser.add_argument("--out", required=True, help="folder for the model and reports")
    args = parser.parse_args(argv)
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    from canopy.plans import job_a, job_b

    spark = SparkSession.builder.appName(f"canopy-job-{args.job}").getOrCreate()
    job = job_a if args.job == "a" else job_b
    result = job.run_job(spark, args.tables, args.out)
    result.write.mode("errorifexists").parquet(os.path.join(args.out, "result"))
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
