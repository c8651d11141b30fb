from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5, raise_error

from tests.building import at, make_df
from tests.comparing import collect_sorted_rows
from tillflow.sinks.tables import AppendTable, KeyedTable, segments_to_keep
from tillflow.storage import (
    Journal,
    Location,
    discarding_intermediates,
    materialize,
    get_shared_dir,
)

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def make_failing_df(spark):
    return spark.range(9).select(
        lit("a").alias("key"), raise_error("disk full").cast("bigint").alias("value")
    )


@pytest.mark.parametrize("small_segment_bytes", [0, 1 << 20])
def test_upserts_replace_by_key_including_null(spark, table, small_segment_bytes):
    table.small_segment_bytes = small_segment_bytes
    assert collect_sorted_rows(table.read()) == []

    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", None), (None, 2), ("", 2)],
        [(None, 3)],
        [],
    ):
        table.upsert(make_df(spark, SCHEMA, rows))
        table.create()

    assert collect_sorted_rows(table.read()) == [
        (None, 3),
        ("", 2),
        ("a", None),
        ("b", 1),
    ]


def test_small_upserts_do_not_rewrite_large_segment(spark, table):
    table.small_segment_bytes = 20_000
    table.upsert(
        spark.range(20_000).select(
            md5(col("id").cast("string")).alias("key"), col("id").alias("value")
        )
    )
    (large_segment,) = table.segment_folders()

    for i in range(3):
        table.upsert(make_df(spark, SCHEMA, [("new", i)]))

    assert table.segment_folders()[:-1] == [large_segment]
    assert table.read().count() == 20_001


@pytest.mark.parametrize(
    "batch_sizes", [[500] * 1000, range(2000, 1000, -1), range(1, 1001)]
)
def test_segment_count_and_write_amplification_stay_logarithmic(batch_sizes):
    segment_sizes, bytes_written = [], 0
    for batch_size in batch_sizes:
        num_retained = segments_to_keep(segment_sizes, small_bytes=100)
        segment_sizes[num_retained:] = [sum(segment_sizes[num_retained:]) + batch_size]
        bytes_written += segment_sizes[-1]
        assert len(segment_sizes) <= 11

    assert bytes_written <= 11 * sum(batch_sizes)


def test_failed_upsert_leaves_data_and_marks_unchanged(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1)]), marks={"batch": 1})

    with pytest.raises(Exception, match="disk full"):
        table.upsert(make_failing_df(spark), marks={"batch": 2})

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.marks() == {"batch": 1}


def test_upsert_evicts_rows_failing_retention_predicate(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("old", 1), ("recent", 5)]))
    table.upsert(make_df(spark, SCHEMA, [("new", 9)]), keep=col("value") >= 5)

    assert collect_sorted_rows(table.read(), "key") == [("new",), ("recent",)]


def test_writer_removes_only_its_own_superseded_segments(spark, table, tmp_path):
    table.replace(make_df(spark, SCHEMA, [("a", 0)]))
    (previous_run_segment,) = table.segment_folders()
    reopened_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    reopened_table.readable_versions = 2

    for i in range(1, 5):
        previous_df = reopened_table.read()
        reopened_table.replace(make_df(spark, SCHEMA, [("a", i)]))

    assert (
        Path(previous_run_segment).exists()
        and previous_run_segment in reopened_table.unused_folders()
    )
    assert len(list(tmp_path.glob("segment-*"))) == 3
    assert collect_sorted_rows(previous_df) == [("a", 3)]


@pytest.fixture
def never_merging(monkeypatch):
    monkeypatch.setattr(
        "tillflow.sinks.tables.segments_to_keep", lambda sizes, *_: len(sizes)
    )


def scans_of(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line], plan.count(
        "LeftAnti"
    )


def test_reads_scan_each_segment_once_without_anti_joins(spark, table, never_merging):
    for i in range(4):
        table.upsert(make_df(spark, SCHEMA, [("a", i), (f"only-{i}", i)]))

    matched_df = table.read_for(
        make_df(spark, "key string", [("a",), ("a",), ("only-1",), ("absent",)])
    )

    assert [
        (len(scans), num_anti_joins)
        for scans, num_anti_joins in map(scans_of, (matched_df, table.read()))
    ] == [(4, 0), (4, 0)]
    assert collect_sorted_rows(matched_df) == [("a", 3), ("only-1", 1)]


def test_read_for_returns_prefilter_false_positives_only_when_allowed(
    spark, table, never_merging, monkeypatch
):
    monkeypatch.setattr("tillflow.operators.sieve._SLOTS", 1)
    stored_rows = [(str(i), i) for i in range(500)]
    lookup_keys_df = make_df(spark, "key string", [("7",)])
    table.upsert(make_df(spark, SCHEMA, stored_rows))

    assert collect_sorted_rows(table.read_for(lookup_keys_df)) == [("7", 7)]
    assert (
        {("7", 7)}
        < set(collect_sorted_rows(table.read_for(lookup_keys_df, allow_others=True)))
        < set(stored_rows)
    )

    table.upsert(make_df(spark, SCHEMA, [("7", 0)]))
    assert collect_sorted_rows(table.read_for(lookup_keys_df, allow_others=True)) == [
        ("7", 0)
    ]


def test_deleted_key_stays_deleted_after_compaction(spark, table, monkeypatch):
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    for num_retained, delete_keys_df in [
        (1, make_df(spark, "key string", [("a",)])),
        (1, None),
        (0, None),
    ]:
        monkeypatch.setattr(
            "tillflow.sinks.tables.segments_to_keep",
            lambda *_, num_retained=num_retained: num_retained,
        )
        table.upsert(make_df(spark, SCHEMA, [("c", 2)]), delete=delete_keys_df)
        assert collect_sorted_rows(table.read()) == [("b", 1), ("c", 2)]

    assert table.read_unmerged().count() == 2


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    journal.add(1, {"by": "first"})

    with pytest.raises(FileExistsError):
        journal.add(1, {"by": "second"})

    assert journal.latest() == (1, {"by": "first"})


def test_appends_are_atomic_and_idempotent(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted_rows(append_table.read()) == []

    with pytest.raises(Exception, match="disk full"):
        append_table.append(make_failing_df(spark), "first")
    for batch_name, value in [("first", 1), ("first", 1), ("second", 2)]:
        append_table.append(make_df(spark, SCHEMA, [("a", value)]), batch_name)

    assert collect_sorted_rows(append_table.read()) == [("a", 1), ("a", 2)]


def test_materialize_truncates_lineage_using_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")

    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_dir(spark).uri.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_only_intermediates_created_inside_context_are_discarded(spark):
    def input_files_exist(df):
        return all(Location(spark, file).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3), "numbers")
    with discarding_intermediates():
        inner_df = materialize(spark.range(3), "numbers")
        assert input_files_exist(inner_df)

    assert input_files_exist(outer_df) and not input_files_exist(inner_df)
