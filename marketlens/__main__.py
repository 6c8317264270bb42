"""Command line: run the batch job or one job and store its result.

    python -m marketlens batch --root s3://.../exports --out s3://.../results
    python -m marketlens job spend_by_state --root ... --out .../spend_by_state.parquet
    python -m marketlens list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens import jobs


def job_names() -> list:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="clean, report, fit and write every result table")
    batch.add_argument("--root", required=True, help="folder holding the raw export tables")
    batch.add_argument("--out", required=True, help="folder for the cleaned and result tables")
    one = sub.add_parser("job", help="run one job and store its result")
    one.add_argument("name", choices=job_names())
    one.add_argument("--root", required=True)
    one.add_argument("--out", required=True, help="where to write the result table")
    one.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    from marketlens.plans import pipeline
    from marketlens.plans.prepared import Prepared
    from marketlens.sources.files import write_table

    spark = SparkSession.builder.appName(f"marketlens-{args.command}").getOrCreate()
    if args.command == "batch":
        manifest = pipeline.full_batch_run(spark, Prepared.load(spark, args.root), args.out)
        for row in manifest.collect():
            print(f"{row.table_name}\t{row.rows}")
    else:
        write_table(getattr(jobs, args.name)(spark, args.root), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
