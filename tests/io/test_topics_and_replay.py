import json
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.building import StreamSource, make_arrow_table, at, make_df, create_session
from tests.comparing import collect_sorted_rows
from tests.messages import messages
from tillflow.schemas import ARRIVAL_ORDER, MESSAGES_SCHEMA
from tillflow.sinks import console
from tillflow.sinks.topics import (
    FileTopicSink,
    KafkaTopicSink,
    to_keyed_json,
    create_topic_sink,
)
from tillflow.sources.replay import replay_table
from tillflow.sources.topics import KafkaAddress, from_kafka_records, stream_topic
from tillflow.storage import Location
from tillflow.streaming.runner import StreamRun, start_foreach_batch, await_queries


def collect_batches(stream_df, checkpoint_dir, column):
    batches = []
    await_queries(
        start_foreach_batch(
            stream_df,
            StreamRun(str(checkpoint_dir)),
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df, column)),
        )
    )
    return [[value for (value,) in batch] for batch in batches]


def test_kafka_address_is_parsed_into_connector_options(spark):
    address = (
        "kafka://one:9092,two:9092/sales?maxOffsetsPerTrigger=500&groupIdPrefix=till"
    )
    kafka = KafkaAddress.parse(address)

    assert kafka.reader_options(skip_lost_offsets=True).items() >= {
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("subscribe", "sales"),
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
        ("maxOffsetsPerTrigger", "500"),
        ("groupIdPrefix", "till"),
    }
    assert kafka.reader_options(skip_lost_offsets=False)["failOnDataLoss"] == "true"
    assert kafka.writer_options()["topic"] == "sales"
    assert isinstance(create_topic_sink(spark, address), KafkaTopicSink)
    assert KafkaAddress.parse("hdfs://cluster/topics/sales") is None
    with pytest.raises(ValueError, match="form"):
        KafkaAddress.parse("kafka://one:9092")


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark,
        schema,
        [(b"k", "é".encode(), "sales", 2, 7, at()), (None, None, "sales", 2, 8, at())],
    )

    messages_df = from_kafka_records(records_df)

    assert messages_df.dtypes == make_df(spark, MESSAGES_SCHEMA, []).dtypes
    assert collect_sorted_rows(messages_df) == [
        (2, 7, at(), "k", "é"),
        (2, 8, at(), None, None),
    ]


def test_file_topic_publishes_idempotently_and_can_be_streamed(spark, tmp_path):
    topic_dir = str(tmp_path / "topic")
    for batch_name, value in [("first", 1), ("first", 1), ("second", None)]:
        FileTopicSink(spark, topic_dir).publish(
            to_keyed_json(make_df(spark, "id int, n int", [(7, value)]), "id"),
            batch_name,
        )

    published_rows = collect_sorted_rows(
        FileTopicSink(spark, topic_dir).read(), "offset_no", "msg_key", "payload"
    )

    assert [row[1:] for row in published_rows] == [
        ("7", '{"id":7,"n":1}'),
        ("7", '{"id":7,"n":null}'),
    ]
    assert collect_batches(
        stream_topic(spark, topic_dir), tmp_path / "checkpoint", "msg_key"
    ) == [["7", "7"]]


def test_large_table_is_replayed_in_ordered_batches(spark, tmp_path):
    session = create_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.shuffle.partitions": "2",
        },
    )
    pq.write_table(
        make_arrow_table(MESSAGES_SCHEMA, messages(*[None] * 900)[::-1]),
        tmp_path / "sale_messages.parquet",
    )

    stream_df = replay_table(session, str(tmp_path), "sale_messages", ARRIVAL_ORDER)
    batches = collect_batches(stream_df, tmp_path / "checkpoint", "offset_no")

    assert len(batches) > 2
    assert [offset for batch in batches for offset in batch] == list(range(900))


def test_small_table_is_replayed_in_two_ordered_batches(spark, tmp_path):
    pq.write_table(
        make_arrow_table(MESSAGES_SCHEMA, messages(*[None] * 90)[::-1]),
        tmp_path / "sale_messages.parquet",
    )

    stream_df = replay_table(spark, str(tmp_path), "sale_messages", ARRIVAL_ORDER)
    first_batch, second_batch = collect_batches(
        stream_df, tmp_path / "checkpoint", "offset_no"
    )

    assert first_batch + second_batch == list(range(90))


def test_set_modified_raises_when_filesystem_ignores_mtime(spark, tmp_path):
    file = Location(spark, str(tmp_path)).create_file("part", "")
    file._files = Mock(getFileStatus=file._files.getFileStatus)
    with pytest.raises(OSError, match="file times"):
        file.set_modified(1000)


def test_query_failure_stops_other_queries(spark, tmp_path):
    stream_df = StreamSource(spark, tmp_path / "feed", "n int").deliver([(1,)])
    run = StreamRun(str(tmp_path / "checkpoint"), interval="1 second")

    def fail_batch(batch_df, batch_name):
        raise ConnectionError("sink is down")

    healthy_query = start_foreach_batch(
        stream_df, run.branch("healthy"), lambda batch_df, batch_name: None
    )
    with pytest.raises(Exception, match="sink is down"):
        await_queries(
            healthy_query,
            start_foreach_batch(stream_df, run.branch("failing"), fail_batch),
        )

    assert not healthy_query.isActive


def test_echo_prints_every_row(spark, capsys):
    console.echo(spark.range(30))
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {"id": n} for n in range(30)
    ]
