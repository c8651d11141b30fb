from tests.building import create_session
from tests.comparing import collect_sorted_rows
from tillflow.sources.log_files import number_lines, read_log_files, stream_log_files
from tillflow.streaming.runner import StreamRun, start_foreach_batch, await_queries

LINES = ["first", "", "\tindented", "same", "same", "é 茶", "x" * 900, ""] * 12


def test_line_numbers_are_preserved_across_splits_in_batch_and_stream(spark, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    for host, lines in [("broker-1", LINES), ("broker-2", ["only"])]:
        host_dir = tmp_path / "logs" / host
        host_dir.mkdir(parents=True)
        (host_dir / "server.log").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
        (host_dir / "notes.txt").write_text("not a log\n")
    log_dirs = [f"{tmp_path}/logs/broker-*"]
    columns = ("host", "line_no", "line_text")
    streamed_rows = []

    def collect_batch(batch_df, _):
        streamed_rows.extend(collect_sorted_rows(number_lines(batch_df), *columns))

    await_queries(
        start_foreach_batch(
            stream_log_files(session, log_dirs),
            StreamRun(str(tmp_path / "checkpoint")),
            collect_batch,
        )
    )

    expected = [
        ("broker-1", line_no, line) for line_no, line in enumerate(LINES, 1)
    ] + [("broker-2", 1, "only")]
    assert collect_sorted_rows(read_log_files(session, log_dirs), *columns) == expected
    assert streamed_rows == expected
