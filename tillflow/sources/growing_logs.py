"""Incrementally read log files that are appended to and rotated between polls.

A log consists of an active file such as ``server.log`` and its rotated files ``server.log.1``, ``server.log.2``
and so on. Each physical file is a generation, identified across renames by a digest of the bytes already
consumed from it. Tasks seek directly to the new bytes, so the cost of a poll scales with the appended data.
"""

import hashlib
import io
from collections.abc import Iterator, Sequence
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.operators.rows import last_per_key
from tillflow.operators.skew import join_dimension
from tillflow.session import register_module_by_value
from tillflow.storage import materialize

GENERATION_KEY = ("log_file", "generation")
POSITION_SCHEMA = "log_file string, generation int, taken_bytes bigint, taken_lines bigint, digest string"

_MATCHED_FILE_SCHEMA = (
    f"{POSITION_SCHEMA}, uri string, size bigint, read_at timestamp, size_digest string"
)
_SPLIT_SCHEMA = "log_file string, generation int, read_at timestamp, end bigint, digest string, count bigint, text string"
_ROTATION_SUFFIX_PATTERN = r"\.(\d+)\z"
_DIGEST_BYTES = 1024

register_module_by_value(__name__)


def read_new_lines(
    positions: DataFrame,
    directories: Sequence[str],
    pattern: str,
    split_bytes: int = 8 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return the complete lines after ``positions`` in logs matching ``pattern``, and the positions that advanced.

    Lines have the ``LOG_LINES_SCHEMA`` columns plus ``generation``. ``log_file`` is the active file's path, and
    ``line_no`` starts at 1 in each generation. Large appends are divided into splits and read in parallel.
    """
    files = materialize(
        _match_files_to_positions(positions, directories, pattern), "log-generations"
    )
    start_offsets = sequence("taken_bytes", col("size") - 1, lit(split_bytes))
    planned_splits = files.where(col("size") > col("taken_bytes")).withColumn(
        "start", explode(start_offsets)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [split | _read_split(split, split_bytes)], schema
            )

    num_tasks = positions.sparkSession.sparkContext.defaultParallelism
    splits = materialize(
        planned_splits.repartition(num_tasks, "uri", "start").mapInArrow(
            read_splits, _SPLIT_SCHEMA
        ),
        "log-splits",
    )
    splits = splits.where(col("count") > 0)

    running_window = Window.partitionBy(*GENERATION_KEY).orderBy("end")
    split_ends = splits.drop("text").join(
        files.select(*GENERATION_KEY, "taken_lines"), [*GENERATION_KEY]
    )
    last_line = col("taken_lines") + F.sum("count").over(running_window)
    split_ends = materialize(
        split_ends.select(
            *GENERATION_KEY, "end", last_line.alias("last_line"), "digest"
        ),
        "log-split-ends",
    )

    lines = join_dimension(
        splits, split_ends.drop("digest"), [*GENERATION_KEY, "end"]
    ).select("*", posexplode(F.split("text", "\n")).alias("place", "line_text"))
    numbered_lines = lines.select(
        *GENERATION_KEY,
        (col("last_line") - col("count") + col("place") + 1).alias("line_no"),
        substring_index(substring_index("log_file", "/", -2), "/", 1).alias("host"),
        "line_text",
        "read_at",
    )
    return numbered_lines, last_per_key(split_ends, GENERATION_KEY, ["end"]).toDF(
        *positions.columns
    )


def _match_files_to_positions(
    positions: DataFrame, directories: Sequence[str], pattern: str
) -> DataFrame:
    """Return each existing file with its generation and read position. The file listing loads only metadata."""
    reader = positions.sparkSession.read.format("binaryFile")
    files = reader.load(
        list(directories), pathGlobFilter=f"{{{pattern},{pattern}.*[0-9]}}"
    ).select(
        regexp_replace("path", _ROTATION_SUFFIX_PATTERN, "").alias("log_file"),
        zeroifnull(
            regexp_extract("path", _ROTATION_SUFFIX_PATTERN, 1).try_cast("bigint")
        ).alias("age"),
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size"),
        col("modificationTime").alias("read_at"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_MATCHED_FILE_SCHEMA))

    def match_group(current_files: pa.Table, saved_positions: pa.Table) -> pa.Table:
        oldest_first = current_files.sort_by([("age", "descending")]).to_pylist()
        return pa.Table.from_pylist(
            list(
                _assign_generations(
                    oldest_first, saved_positions.sort_by("generation").to_pylist()
                )
            ),
            schema,
        )

    return (
        files.groupBy("log_file")
        .cogroup(positions.groupBy("log_file"))
        .applyInArrow(match_group, _MATCHED_FILE_SCHEMA)
    )


def _assign_generations(
    files: list[dict], saved_positions: list[dict]
) -> Iterator[dict]:
    """Match one log's files to its saved positions, both oldest first. Unmatched files get a new generation."""
    latest_generation = saved_positions[-1]["generation"] if saved_positions else 0
    for file in files:
        with _open_file(file["uri"]) as source:
            candidates = (
                pos for pos in saved_positions if pos["taken_bytes"] <= file["size"]
            )
            position = next(
                (
                    pos
                    for pos in candidates
                    if _compute_digest(source, pos["taken_bytes"]) == pos["digest"]
                ),
                None,
            )
            saved_positions = (
                saved_positions[saved_positions.index(position) + 1 :]
                if position
                else []
            )
            latest_generation += position is None
            initial_position = {
                "generation": latest_generation,
                "taken_bytes": 0,
                "taken_lines": 0,
            }
            yield file | (position or initial_position) | {
                "size_digest": _compute_digest(source, file["size"])
            }


def _read_split(split: dict, split_bytes: int) -> dict:
    """Return the complete lines starting in a split (no final newline), with their count, end offset and digest."""
    with _open_file(split["uri"]) as source:
        if _compute_digest(source, split["size"]) != split["size_digest"]:
            raise OSError(
                f"{split['uri']} was rotated during the poll; the next poll will find it"
            )
        source.seek(max(split["start"] - 1, 0))
        if split["start"]:
            source.readline()
        start = source.tell()
        data = source.read(
            max(min(split["start"] + split_bytes, split["size"]) - start, 0)
        )
        if data and not data.endswith(b"\n"):
            data += source.readline(split["size"] - source.tell())
        data = data[: data.rfind(b"\n") + 1]
        end = start + len(data)
        text = data.replace(b"\r\n", b"\n")[:-1].decode(errors="replace")
        return {
            "end": end,
            "digest": _compute_digest(source, end),
            "count": data.count(b"\n"),
            "text": text,
        }


def _open_file(uri: str) -> io.BufferedReader:
    filesystem, path = FileSystem.from_uri(quote(uri, safe=punctuation))
    return io.BufferedReader(filesystem.open_input_file(path))


def _compute_digest(source: io.BufferedReader, length: int) -> str:
    """Hash the head and tail of the file's first ``length`` bytes."""
    digest = hashlib.sha256()
    sample_size = min(length, _DIGEST_BYTES)
    for start in (0, length - sample_size):
        source.seek(start)
        digest.update(source.read(sample_size))
    return digest.hexdigest()
