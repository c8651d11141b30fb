import json
from unittest.mock import Mock, patch

import pytest

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tillflow.logs.indexing import poll_log_files
from tillflow.sinks.index import BulkFileIndexSink
from tillflow.sinks.tables import KeyedTable
from tillflow.sources.growing_logs import POSITION_SCHEMA, read_new_lines


@pytest.fixture
def log(tmp_path):
    (tmp_path / "broker é").mkdir()
    return tmp_path / "broker é" / "server.log"


def append(path, text):
    with open(path, "ab") as file:
        file.write(text.encode())


def test_lines_are_indexed_exactly_once_across_appends_rotations_and_failures(
    spark, tmp_path, log
):
    index = BulkFileIndexSink(spark, f"{tmp_path}/index")
    rotated_log_1 = log.with_suffix(".log.1")
    rotated_log_2 = log.with_suffix(".log.2")

    def poll(sink=index):
        poll_log_files(spark, [f"{tmp_path}/broker*"], sink, f"{tmp_path}/positions")

    append(log.with_suffix(".txt"), "not a log\n")
    append(log, "started\nhal")
    poll()
    append(log, "f\n\n")
    log.rename(rotated_log_1)
    append(log, "started\n")
    with pytest.raises(ConnectionError):
        poll(Mock(upsert=Mock(side_effect=ConnectionError)))
    poll()
    append(rotated_log_1, "straggler\n")
    rotated_log_1.rename(rotated_log_2)
    log.rename(rotated_log_1)
    append(log, "third\n")
    poll()
    poll()
    log.write_text("truncated\n")
    poll()

    documents = [
        json.loads(document)
        for (document,) in collect_sorted_rows(index.read_unmerged(), "document")
    ]
    assert sorted(
        (doc["generation"], doc["line_no"], doc["line_text"], doc["poll_no"])
        for doc in documents
    ) == [
        (1, 1, "started", 1),
        (1, 2, "half", 2),
        (1, 3, "", 2),
        (1, 4, "straggler", 3),
        (2, 1, "started", 2),
        (3, 1, "third", 3),
        (4, 1, "truncated", 5),
    ]
    assert {document["host"] for document in documents} == {"broker é"}


def test_polling_preserves_existing_segments_and_retries_without_duplicates(
    spark, tmp_path, log
):
    def poll():
        index = BulkFileIndexSink(spark, f"{tmp_path}/index")
        poll_log_files(spark, [f"{tmp_path}/broker*"], index, f"{tmp_path}/positions")
        return index

    class FailingPositionsTable(KeyedTable):
        upsert = Mock(side_effect=OSError("crashed"))

    append(log, "same\n")
    with patch(
        "tillflow.logs.indexing.KeyedTable", FailingPositionsTable
    ), pytest.raises(OSError, match="crashed"):
        poll()
    for text in ("same\n", "\n"):
        append(log, text)
        index = poll()

    documents = [
        json.loads(document)
        for (document,) in collect_sorted_rows(index.read(), "document")
    ]
    assert sorted((doc["line_no"], doc["line_text"]) for doc in documents) == [
        (1, "same"),
        (2, "same"),
        (3, ""),
    ]
    assert len(index.segment_folders()) == 3 and index.unused_folders() == []


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_reads_complete_lines_across_split_boundaries(spark, log, split_bytes):
    lines = ["", "é🫖", "", "", "a" * 30, "same", "same"]
    append(log, "\n".join(lines) + "\r\nunfinished")

    new_lines, updated_positions = read_new_lines(
        make_df(spark, POSITION_SCHEMA, []), [str(log.parent)], "*.log", split_bytes
    )

    assert collect_sorted_rows(new_lines, "line_no", "line_text") == list(
        enumerate(lines, 1)
    )
    assert collect_sorted_rows(updated_positions, "taken_bytes", "taken_lines") == [
        (log.stat().st_size - len("unfinished"), len(lines))
    ]
