import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import Row

from tests.building import make_df, create_session
from tests.comparing import collect_sorted_rows
from tillflow.sinks import index as indices
from tillflow.sinks.index import (
    DOCUMENT_SCHEMA,
    BulkFileIndexSink,
    SearchClusterIndexSink,
    create_index_sink,
    send_bulk,
)
from tillflow.sinks.tables import segments_to_keep


def read_bulk_lines(sink):
    files = (
        file
        for segment_dir in sink.segment_folders()
        for file in Path(segment_dir).rglob("part-*")
    )
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_upsert_replaces_document_by_id_across_indices(spark, tmp_path):
    sink = BulkFileIndexSink(spark, str(tmp_path))
    doc_id = 'quote " and\nnewline'

    sink.upsert(make_df(spark, DOCUMENT_SCHEMA, [("day-1", doc_id, '{"n":1}')]))
    sink.upsert(make_df(spark, DOCUMENT_SCHEMA, [("day-2", doc_id, '{"n":2}')]))

    assert read_bulk_lines(sink) == [
        {"index": {"_index": "day-2", "_id": doc_id}},
        {"n": 2},
    ]


def test_documents_round_trip_across_file_splits(spark, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "53"})
    action_prefix = '\n{"index":{"_index":'
    rows = [
        ("i", f"é{n}", json.dumps({"index": {"n": n}, "text": action_prefix * (n % 3)}))
        for n in range(40)
    ]
    sink = BulkFileIndexSink(session, str(tmp_path))

    sink.replace(make_df(session, DOCUMENT_SCHEMA, rows).coalesce(1))

    assert collect_sorted_rows(sink.read()) == sorted(rows)


@pytest.mark.parametrize(
    "write_sizes", [[500] * 1000, range(2000, 1000, -1), range(1, 1001)]
)
def test_compaction_bounds_segment_count_and_write_amplification(write_sizes):
    segment_sizes, bytes_written = [], 0
    for write_size in write_sizes:
        num_retained = segments_to_keep(
            segment_sizes, small_bytes=0, ratio=BulkFileIndexSink.merge_ratio
        )
        segment_sizes[num_retained:] = [sum(segment_sizes[num_retained:]) + write_size]
        bytes_written += segment_sizes[-1]
        assert len(segment_sizes) <= 20

    assert bytes_written <= 5 * sum(write_sizes)


def test_read_projects_fields_from_latest_document_version(spark, tmp_path):
    for rows in (
        [("i", "a", '{"n":1}'), ("i", "b", '{"n":2,"other":0}')],
        [("i", "a", "{}")],
    ):
        sink = BulkFileIndexSink(spark, str(tmp_path))
        sink.upsert(make_df(spark, DOCUMENT_SCHEMA, rows))

    assert len(sink.segment_folders()) == 2
    assert collect_sorted_rows(sink.read("n int"), "doc_id", "document.*") == [
        ("a", None),
        ("b", 2),
    ]


def test_create_index_sink_selects_type_from_address(spark, tmp_path):
    assert isinstance(
        create_index_sink(spark, "https://search.example:9200"), SearchClusterIndexSink
    )
    assert isinstance(create_index_sink(spark, str(tmp_path)), BulkFileIndexSink)


@pytest.fixture
def cluster(monkeypatch):
    """Mock ``urlopen`` to record each request body and return or raise the next queued response."""

    class FakeCluster:
        bodies, replies = [], []

    def fake_urlopen(request, timeout):
        FakeCluster.bodies.append(request.data)
        response = (
            FakeCluster.replies.pop(0) if FakeCluster.replies else {"status": 201}
        )
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(
            json.dumps({"items": [{"index": {"_id": "a", **response}}]}).encode()
        )

    monkeypatch.setattr(indices.request, "urlopen", fake_urlopen)
    return FakeCluster


def send_entries(*entries, retries=2):
    send_bulk(
        "http://search.example/_bulk",
        8,
        retries,
        [Row(entry=entry) for entry in entries],
    )


def test_send_bulk_limits_request_size(cluster):
    send_entries("a\n1", "b\n2", "c\n3")
    assert cluster.bodies == [b"a\n1\nb\n2\n", b"c\n3\n"]


def test_send_bulk_retries_transient_errors(cluster):
    cluster.replies += [
        HTTPError("", 503, "busy", {}, None),
        {"status": 429, "error": "queue full"},
    ]
    send_entries("a\n1")
    assert cluster.bodies == [b"a\n1\n"] * 3


@pytest.mark.parametrize(
    ("status", "failure"), [(400, ValueError), (429, ConnectionError)]
)
def test_send_bulk_raises_on_rejected_document(cluster, status, failure):
    cluster.replies += [{"status": status, "error": "no"}]
    with pytest.raises(failure):
        send_entries("a\n1", retries=0)
