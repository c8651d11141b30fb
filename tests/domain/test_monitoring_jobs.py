import json
import random
import re
import time
from pathlib import Path

from tests.building import StreamSource, at, make_df
from tests.comparing import collect_sorted_rows
from tests.domain.failures import run_batch_with_crashes
from tillflow.logs.events import LOG_EVENTS_SCHEMA, EventAssembler
from tillflow.logs.indexing import dissect_events, ship_events
from tillflow.logs.lines import parse_lines
from tillflow.metrics.alerts import NOTIFICATIONS_SCHEMA, AlertRule, start_alerting
from tillflow.metrics.export import TIME_SERIES_TABLE, export_metrics
from tillflow.metrics.named_alerts import (
    NAMED_NOTIFICATIONS_SCHEMA,
    parse_alerts,
    start_named_alerts,
)
from tillflow.metrics.rules import NamingRule
from tillflow.metrics.targets import ScrapeJob, target_uptime
from tillflow.schemas import LOG_LINES_SCHEMA, METRIC_SAMPLES_SCHEMA
from tillflow.sinks.index import BulkFileIndexSink
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.runner import await_queries


def log_lines(*texts, first=1, file="a.log"):
    return [
        (file, line_no, "broker-1", text, at())
        for line_no, text in enumerate(texts, first)
    ]


def test_parses_line_into_timestamp_level_component_and_metadata(strained):
    texts = [
        "[2025-03-01 00:00:07,250] WARN [Pulse  b=1, a=x=y,b=2 c= =d e] slow",
        "\tat somewhere",
    ]
    parsed = parse_lines(make_df(strained, LOG_LINES_SCHEMA, log_lines(*texts)))

    assert collect_sorted_rows(
        parsed,
        "line_no",
        "event_time",
        "log_level",
        "component",
        "log_message",
        "metadata",
    ) == [
        (1, at(7.25), "WARN", "Pulse", "slow", [("a", "x=y"), ("b", "2")]),
        (2, at(), None, None, None, None),
    ]


def test_shipping_tagged_events_is_idempotent(spark, output_path):
    index = BulkFileIndexSink(spark, output_path)
    lines = make_df(
        spark, LOG_LINES_SCHEMA, log_lines("[noon] INFO [Ballot] won", "\tby one vote")
    )
    fields_to_drop = ["host", "read_at", "parsed.timestamp", "parsed.absent", "absent"]

    for _ in range(2):
        ship_events(lines, index, tags={"site": "north"}, drop=fields_to_drop)

    ((index_name, doc_id, document),) = collect_sorted_rows(index.read())
    assert (index_name, doc_id) == ("log-events-2025.03.01", "a.log:1")
    assert json.loads(document) == {
        "log_file": "a.log",
        "first_line": 1,
        "last_line": 2,
        "line_count": 2,
        "message": "[noon] INFO [Ballot] won\n\tby one vote",
        "parsed": {
            "log_level": "INFO",
            "raft_manager": "Ballot",
            "message": "won\n\tby one vote",
        },
        "site": "north",
    }


def test_multiline_event_spanning_batches_is_assembled_exactly_once(
    spark, tmp_path, run, output_path
):
    log_source = StreamSource(spark, tmp_path / "lines", LOG_LINES_SCHEMA)
    output = AppendTable(spark, output_path, LOG_EVENTS_SCHEMA)

    def start_query():
        return EventAssembler(spark, output, run).start(log_source.stream())

    log_source.deliver(
        log_lines("tail", "[one", "a") + log_lines("[idle", file="b.log")
    )
    await_queries(start_query())
    assert collect_sorted_rows(output.read(), "message") == [("tail",)]

    log_source.deliver(log_lines("[one", "a", "", "b", "[two", first=2))
    run_batch_with_crashes(start_query, run)
    for _ in range(2):
        EventAssembler(spark, output, run).finish()

    assert collect_sorted_rows(
        output.read(), "log_file", "first_line", "line_count", "message"
    ) == [
        ("a.log", 1, 1, "tail"),
        ("a.log", 2, 4, "[one\na\n\nb"),
        ("a.log", 6, 1, "[two"),
        ("b.log", 1, 1, "[idle"),
    ]


def test_alert_fires_once_and_resolves_across_batches_and_crashes(
    spark, tmp_path, topic, run, caplog
):
    metric_source = StreamSource(spark, tmp_path / "samples", METRIC_SAMPLES_SCHEMA)

    def write_samples(values_by_second):
        metric_source.deliver(
            [
                (at(second), "broker-1", "load", value)
                for second, value in values_by_second.items()
            ]
        )

    def start_query():
        return start_alerting(
            metric_source.stream(), AlertRule("load", limit=5), topic, run
        )

    write_samples({0: 9.0, 10: 5.0, 20: 9.0, 50: 9.0})
    await_queries(start_query())
    write_samples({50: 9.0, 80: 9.0, 90: 9.0})
    run_batch_with_crashes(start_query, run)
    write_samples({100: 9.0, 131: 9.0, 140: None})
    await_queries(start_query())

    assert collect_sorted_rows(
        topic.payloads(NOTIFICATIONS_SCHEMA), "pending_since", "status", "notified_at"
    ) == [
        (at(20), "firing", at(80)),
        (at(20), "resolved", at(131)),
    ]
    assert "skipped 1 repeated or out-of-order rows" in caplog.text


def test_rerunning_ship_events_stores_only_changed_documents(spark, output_path):
    for texts in (
        ["[one", "[two"],
        ["[one", "[two"],
        ["[one", "[two", "[three"],
        ["[one", "[two", "[three"],
    ):
        ship_events(
            make_df(spark, LOG_LINES_SCHEMA, log_lines(*texts)),
            BulkFileIndexSink(spark, output_path),
        )

    assert (
        sum(
            file.read_text().count('"_id"')
            for file in Path(output_path).rglob("part-*")
        )
        == 3
    )


def test_dissect_events_matches_non_greedy_regex_in_linear_time(spark):
    rng = random.Random(0)
    reference_regex = re.compile(r"(?s)\[(.*?)\] (.*?) \[(.*?)\] (.*)")
    texts = {
        "".join(rng.choices(["[", "[", "] ", " [", "]", " ", "é", "\n"], k=9))
        for _ in range(2000)
    }
    dissected = dissect_events(make_df(spark, "message string", zip(texts))).collect()
    assert dict(dissected) == {
        text: (match := reference_regex.fullmatch(text)) and match.groups()
        for text in texts
    }

    pathological_input = "[" + "a] b\n" * 50_000 + " [c\n" * 50_000
    start_time = time.monotonic()
    assert (
        dissect_events(make_df(spark, "message string", [(pathological_input,)]))
        .first()
        .parsed
        is None
    )
    assert time.monotonic() - start_time < 10


def test_named_alerts_track_state_independently_and_include_annotations(
    spark, tmp_path, topic, run
):
    metric_source = StreamSource(spark, tmp_path / "samples", METRIC_SAMPLES_SCHEMA)
    alerts = parse_alerts(
        """[{"name": "Low", "metric_name": "free", "limit": 5, "below": true, "hold": 10, "summary": "Nearly full"},
            {"name": "Out", "metric_name": "free", "limit": 1, "below": true, "hold": 0, "severity": "page"}]"""
    )
    settings = {
        "alerts": alerts,
        "naming": [NamingRule("free.", "free")],
        "jobs": [ScrapeJob("disks", 7, ["disk*"])],
    }

    def start_query():
        return start_named_alerts(metric_source.stream(), topic, run, **settings)

    metric_source.deliver(
        [(at(0), "disk-1", "freeA", 4.0), (at(0), "disk-1", "freeB", 9.0)]
    )
    await_queries(start_query())
    metric_source.deliver(
        [(at(10), "disk-1", "freeA", 0.0), (at(20), "disk-1", "freeB", 1.0)]
    )
    run_batch_with_crashes(start_query, run)

    notifications = topic.payloads(NAMED_NOTIFICATIONS_SCHEMA)
    assert collect_sorted_rows(
        notifications,
        "alert_name",
        "status",
        "pending_since",
        "notified_at",
        "severity",
        "summary",
        "instance",
    ) == [
        ("Low", "firing", at(0), at(10), "warning", "Nearly full", "disk-1:7"),
        ("Out", "firing", at(10), at(10), "page", None, "disk-1:7"),
        ("Out", "resolved", at(10), at(20), "page", None, "disk-1:7"),
    ]


def test_uptime_includes_targets_without_samples_and_unconfigured_hosts(spark):
    scrapes = [("a-1", 0), ("a-1", 0), ("a-1", 19.9), ("a-1", 40), ("stranger", 20)]
    samples = make_df(
        spark,
        METRIC_SAMPLES_SCHEMA,
        [(at(second), host, "load", None) for host, second in scrapes],
    )
    jobs = [
        ScrapeJob("first", 1, ["a*"]),
        ScrapeJob("second", 2, ["a-1"]),
        ScrapeJob("third", 3, ["silent"]),
    ]

    assert collect_sorted_rows(target_uptime(samples, jobs)) == [
        ("a-1", "first", "a-1:1", at(0), at(20), True, 2),
        ("a-1", "first", "a-1:1", at(20), at(40), False, 0),
        ("a-1", "first", "a-1:1", at(40), at(50), True, 1),
        ("silent", "third", "silent:3", at(0), at(50), False, 0),
        ("stranger", None, None, at(0), at(20), False, 0),
        ("stranger", None, None, at(20), at(30), True, 1),
        ("stranger", None, None, at(30), at(50), False, 0),
    ]
    assert collect_sorted_rows(target_uptime(samples.limit(0), jobs)) == []
