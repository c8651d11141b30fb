"""Sinks that publish keyed JSON messages to a Kafka topic or a file-backed topic."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillflow.functions.json_values import to_json_object
from tillflow.operators.rows import with_json_fields
from tillflow.schemas import MESSAGES_SCHEMA
from tillflow.sinks.tables import AppendTable
from tillflow.sources.topics import KafkaAddress

# The number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_NUMBER_BITS = 33


def to_keyed_json(
    df: DataFrame, key_column: str, *, keep_nulls: bool = True
) -> DataFrame:
    """Serialize each row to a message, with ``key_column`` as ``msg_key`` and the whole row as a JSON ``payload``."""
    return df.select(
        col(key_column).cast("string").alias("msg_key"),
        to_json_object(*df.columns, keep_nulls=keep_nulls).alias("payload"),
    )


class TopicSink(Protocol):
    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish rows with ``msg_key`` and ``payload`` columns."""


class KafkaTopicSink:
    """A Kafka sink with at-least-once delivery: a replayed batch is resent with the same keys and payloads."""

    def __init__(self, address: KafkaAddress):
        self._address = address

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("payload").alias("value")
        )
        records.write.format("kafka").options(**self._address.writer_options()).save()


class FileTopicSink:
    """A file-backed topic that writes each batch exactly once and can be read with ``stream_topic``.

    A message's partition is the id of the Spark partition that wrote it. Offsets increase across batches, with gaps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, MESSAGES_SCHEMA)
        self._batches = len(self._table.batch_names())

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        row_number = monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_NUMBER_BITS) - 1
        )
        records = messages.withColumns(
            {
                "partition_no": spark_partition_id().cast("bigint"),
                "offset_no": row_number + (self._batches << _ROW_NUMBER_BITS),
                "received_at": current_timestamp(),
            }
        )
        if self._table.append(records, batch_name):
            self._batches += 1

    def read(self) -> DataFrame:
        return self._table.read()

    def payloads(self, schema: str) -> DataFrame:
        """Parse the payloads back into the rows that ``to_keyed_json`` serialized."""
        return with_json_fields(self.read().select("payload"), "payload", schema).drop(
            "payload"
        )


def create_topic_sink(spark: SparkSession, address: str) -> TopicSink:
    kafka_address = KafkaAddress.parse(address)
    return (
        KafkaTopicSink(kafka_address)
        if kafka_address
        else FileTopicSink(spark, address)
    )
