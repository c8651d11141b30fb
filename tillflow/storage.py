"""Utilities for the cluster's shared storage: file locations, working directories and small journals."""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_local

_intermediate_locations: ContextVar[list[OwnedLocation]] = ContextVar("intermediates")


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)
        if self._files.getFileStatus(self._path).getModificationTime() != epoch_millis:
            raise OSError(f"the storage of {self.uri} does not let file times be set")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_child(self, prefix: str) -> OwnedLocation:
        """Return a uniquely named location in this directory."""
        return OwnedLocation(self.spark, f"{self.uri}/{prefix}-{uuid4().hex}")

    def create_file(self, name: str, text: str) -> OwnedLocation:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self.new_child("_draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_file.move_to(self / name)


class OwnedLocation(Location):
    """A location created by this run. Only owned locations are ever moved or deleted."""

    def move_to(self, target: Location) -> OwnedLocation:
        if target.exists():
            raise FileExistsError(
                f"{target.uri} already exists; is a second writer running?"
            )
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
        return OwnedLocation(self.spark, target.uri)

    def discard(self) -> None:
        self._files.delete(self._path, True)


class Journal:
    """A directory of versioned JSON entries where the latest is current. Assumes one writer at a time."""

    def __init__(self, directory: Location):
        self._folder = directory

    def latest(self) -> tuple[int, dict]:
        """Return the version and content of the latest entry, or ``(0, {})`` if the journal is empty."""
        names = self._folder.names()
        if not names:
            return 0, {}
        return int(names[-1].removesuffix(".json")), json.loads(
            (self._folder / names[-1]).read_text()
        )

    def add(self, version: int, entry: dict) -> OwnedLocation:
        """Write ``entry`` as ``version``, failing if another writer has already written that version."""
        return self._folder.create_file(f"{version:012d}.json", json.dumps(entry))


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the directory set by ``spark.checkpoint.dir``, which is accessible from every cluster node."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return Location(spark, sc.getCheckpointDir())


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application ID."""
    return _new_work_location(spark, prefix).uri


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for accessing ``uri`` from Python code in a task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, the
    result has a known size and supports column pruning downstream.
    """
    work_dir = _new_work_location(df.sparkSession, prefix)
    _intermediate_locations.get([]).append(work_dir)
    df.write.parquet(work_dir.uri)
    return df.sparkSession.read.schema(df.schema).parquet(work_dir.uri)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate tables that ``materialize`` wrote inside the block."""
    locations: list[OwnedLocation] = []
    token = _intermediate_locations.set(locations)
    try:
        yield
    finally:
        _intermediate_locations.reset(token)
        for location in locations:
            location.discard()


def _new_work_location(spark: SparkSession, prefix: str) -> OwnedLocation:
    return (
        get_shared_dir(spark) / f"tillflow-{spark.sparkContext.applicationId}"
    ).new_child(prefix)
