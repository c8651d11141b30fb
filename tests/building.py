"""Helpers for building small test DataFrames and streams."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.operators.skew import BLOCK_ROWS_SETTING
from tillflow.sources.replay import BATCHES_SETTING
from tillflow.sources.tables import stream_parquet_dir

START = datetime(2025, 3, 1, tzinfo=UTC)

STRESS_SETTINGS = {
    BLOCK_ROWS_SETTING: "4",
    BATCHES_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def create_session(spark: SparkSession, settings: dict) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


class StreamSource:
    """A streaming source for tests, backed by a directory of Parquet files."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: str):
        source_dir.mkdir()
        self._spark = spark
        self._folder = source_dir
        self._schema = schema
        self._deliveries = 0

    def deliver(self, rows) -> DataFrame:
        """Write the rows to a new Parquet file and return a stream over all files written so far."""
        self._deliveries += 1
        pq.write_table(
            make_arrow_table(self._schema, rows),
            self._folder / f"{self._deliveries}.parquet",
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_parquet_dir(self._spark, str(self._folder), self._schema)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch write, forcing a replay."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()
