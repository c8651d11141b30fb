"""CLI job for running a built-in query by name."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillflow.cli.options import JobRegistry, option
from tillflow.plans.catalog import discover_queries

JOBS = JobRegistry()


@JOBS.add(
    option(
        "--name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    option("--data", "folder of the input tables, each named <table>.parquet"),
    option(
        "--output",
        "new Parquet folder for the result; otherwise its first rows are shown",
        default=None,
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
