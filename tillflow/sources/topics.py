"""Read message topics from Kafka or Parquet.

A topic address is either ``kafka://host:port[,host:port]/name[?option=value]`` or the path of a Parquet
directory that emulates a topic. Both produce rows with the ``schemas.MESSAGES_SCHEMA`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.schemas import MESSAGES_SCHEMA
from tillflow.sources.tables import stream_parquet_dir


@dataclass(frozen=True)
class KafkaAddress:
    """A parsed ``kafka://`` address. ``options`` are passed to Spark's Kafka connector unchanged."""

    servers: str
    topic: str
    options: dict[str, str]

    @classmethod
    def parse(cls, address: str) -> KafkaAddress | None:
        """Parse a Kafka address, or return None for a directory path."""
        parts = urlsplit(address)
        if parts.scheme != "kafka":
            return None
        topic = parts.path.strip("/")
        if not parts.netloc or not topic:
            raise ValueError("a Kafka address has the form kafka://host:port/topic")
        return cls(parts.netloc, topic, dict(parse_qsl(parts.query)))

    def reader_options(self, skip_lost_offsets: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(not skip_lost_offsets).lower(),
            # Without this, a hot partition would be read and decoded by a single task.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.compression.type": "lz4",
            **self.options,
        }


def stream_topic(
    spark: SparkSession, address: str, *, skip_lost_offsets: bool = False
) -> DataFrame:
    """Stream a topic from its earliest message.

    The stream fails if messages expire before they are read, unless ``skip_lost_offsets`` is set.
    """
    kafka_address = KafkaAddress.parse(address)
    if kafka_address is None:
        return stream_parquet_dir(
            spark, address, MESSAGES_SCHEMA, skip_lost_files=skip_lost_offsets
        )
    records = (
        spark.readStream.format("kafka")
        .options(**kafka_address.reader_options(skip_lost_offsets))
        .load()
    )
    return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGES_SCHEMA``."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
