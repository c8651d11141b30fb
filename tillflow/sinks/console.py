"""Console output for monitoring a running job."""

from pyspark.sql import DataFrame

from tillflow.functions.json_values import to_json_object


def echo(df: DataFrame) -> None:
    """Print every row as a line of JSON, fetching one partition at a time. Intended for low-volume data."""
    for row in df.select(to_json_object(*df.columns).alias("line")).toLocalIterator():
        print(row.line)
