"""Parquet tables with atomic upserts and appends."""

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillflow.functions.logic import null_as_false
from tillflow.operators.rows import union_with_label, last_per_key, empty_dataframe
from tillflow.operators.sieve import sieve
from tillflow.session import cached
from tillflow.storage import Journal, Location, OwnedLocation

# Marks a tombstone: a row that only hides older rows with the same key.
DELETED_COLUMN = "_deleted"
_LAYER_COLUMN = "_layer"


def segments_to_keep(
    sizes: Sequence[int], small_bytes: int, inherited_count: int = 0, ratio: int = 1
) -> int:
    """Return how many of a table's segments, given oldest first, the next upsert leaves uncompacted.

    A segment is kept if it exceeds ``small_bytes`` and all newer segments total less than ``ratio`` times its size.
    So both the segment count and the number of times a row is rewritten grow logarithmically with the
    table's size. A higher ratio means fewer rewrites and more segments.
    The first ``inherited_count`` segments are from earlier runs. Compaction would not delete their files, so
    they are not compacted just for being small.
    """
    for index, size in enumerate(sizes):
        if size * ratio <= sum(sizes[index + 1 :]) or (
            index >= inherited_count and size <= small_bytes
        ):
            return index
    return len(sizes)


class KeyedTable:
    """A merge-on-read table with one row per key, where null is treated as an ordinary key value.

    Each write goes to a new segment folder and is committed only once a journal entry lists it, so a failed
    write leaves the previous version readable. Rows in newer segments supersede those in older ones. An upsert
    compacts only the newest few segments, so its cost scales with the size of the change, not of the table.
    """

    text_limit = None
    small_segment_bytes = 32 << 20
    merge_ratio = 1
    # The number of later writes after which the files of a reader's version are deleted.
    readable_versions = 20

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._folder = Location(spark, path)
        self._journal = Journal(self._folder / "versions")
        self._own_segments: dict[str, OwnedLocation] = {}
        self._own_versions: deque[tuple[OwnedLocation, dict[str, int]]] = deque()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        version, _ = self._journal.latest()
        if version == 0:
            self._journal.add(1, {"segments": {}, "marks": {}})

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the result."""
        segment_dfs = self._layers()
        return self._current(self._stacked(segment_dfs), len(segment_dfs))

    def read_for(self, keys_df: DataFrame, *, allow_others: bool = False) -> DataFrame:
        """Return the rows that match ``keys_df``, which has some or all key columns. Null keys never match.

        Each segment is scanned once, and an approximate pre-filter drops most non-matching keys before any shuffle.
        A semi join removes the false positives. A caller that goes on to group by key can set ``allow_others``,
        which skips that join unless segments have to be merged.
        """
        segment_dfs = self._layers()
        lookup_key = struct(*keys_df.columns)
        if not segment_dfs:
            return empty_dataframe(self.spark, self.schema)
        candidates = (
            sieve(
                self._stacked(segment_dfs),
                lookup_key,
                keys_df.select(lookup_key),
                "_likely",
            )
            .filter("_likely")
            .drop("_likely")
        )
        if len(segment_dfs) > 1 or not allow_others:
            candidates = candidates.join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return self._current(candidates, len(segment_dfs))

    def read_unmerged(self) -> DataFrame:
        """Return the current rows plus some superseded ones. Filters are pushed down to every segment's files."""
        return self._stacked(self._layers()).select(*self.schema.names)

    def segment_folders(self) -> list[str]:
        """Return the segment folders of the current version, oldest first."""
        return [
            f"{self._folder.uri}/{name}"
            for name in self._journal.latest()[1].get("segments", {})
        ]

    def unused_folders(self) -> list[str]:
        """Return the segment folders not in the current version. The table's owner must delete those of earlier runs."""
        existing_folders = (
            f"{self._folder.uri}/{name}"
            for name in self._folder.names()
            if name.startswith("segment-")
        )
        return sorted(set(existing_folders) - set(self.segment_folders()))

    def marks(self) -> dict:
        """Return the commit metadata, such as a batch name, that the last write saved with its rows."""
        return self._journal.latest()[1].get("marks", {})

    def upsert(
        self,
        df: DataFrame,
        *,
        delete: DataFrame | None = None,
        marks: Mapping | None = None,
        keep: Column | None = None,
    ) -> None:
        """Insert ``df``, which must have unique keys, replacing any existing rows with the same keys.

        The same commit deletes the keys in ``delete``, which must not appear in ``df``. Rows that fail the ``keep``
        predicate are dropped from the segment this call writes, which lets old rows expire.
        """
        version, manifest = self._journal.latest()
        segments = list(manifest.get("segments", {}).items())
        inherited_count = (
            sum(name not in self._own_segments for name, _ in segments)
            if keep is None
            else 0
        )
        sizes = [size for _, size in segments]
        retained_count = segments_to_keep(
            sizes, self.small_segment_bytes, inherited_count, self.merge_ratio
        )
        dfs_to_compact = [
            self._read_segment(f"{self._folder.uri}/{name}")
            for name, _ in segments[retained_count:]
        ]

        merged_df = df.select(*self.schema.names, lit(False).alias(DELETED_COLUMN))
        if delete is not None:
            merged_df = merged_df.unionByName(
                delete.select(*self.keys, lit(True).alias(DELETED_COLUMN)),
                allowMissingColumns=True,
            )
        if dfs_to_compact:
            merged_df = self._arranged(
                last_per_key(
                    self._stacked([*dfs_to_compact, merged_df]),
                    self.keys,
                    [_LAYER_COLUMN],
                ).drop(_LAYER_COLUMN)
            )
        if not retained_count:
            merged_df = merged_df.filter(~null_as_false(col(DELETED_COLUMN)))
        new_segment = self._new_segment(
            merged_df
            if keep is None
            else merged_df.filter(keep | null_as_false(col(DELETED_COLUMN)))
        )
        self._publish(version + 1, dict(segments[:retained_count]) | new_segment, marks)

    def refresh(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows of ``df``, so that a rerun uses no extra storage."""
        if not self.segment_folders():
            self.upsert(df)
            return
        row_struct = struct(*self.schema.names)
        with cached(df):
            existing_df = self.read_for(df.select(*self.keys)).select(
                row_struct.alias("_stored")
            )
            with cached(
                df.join(existing_df, row_struct == col("_stored"), "left_anti")
            ) as changed_df:
                if not changed_df.isEmpty():
                    self.upsert(self._arranged(changed_df))

    def replace(self, df: DataFrame, *, marks: Mapping | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        version, _ = self._journal.latest()
        self._publish(
            version + 1, self._new_segment(df.select(*self.schema.names)), marks
        )

    def _write_segment(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read_segment(self, folder: str) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema]).add(DELETED_COLUMN, "boolean")
        ).parquet(folder)

    def _arranged(self, shuffled_df: DataFrame) -> DataFrame:
        """Hook for subclasses to repartition rows for writing after they have been shuffled by key."""
        return shuffled_df

    def _layers(self) -> list[DataFrame]:
        return [self._read_segment(folder) for folder in self.segment_folders()]

    def _stacked(self, segment_dfs: list[DataFrame]) -> DataFrame:
        """Union the segments, tagging each row with its segment's index (0 is the oldest)."""
        segment_dfs = segment_dfs or [
            empty_dataframe(self.spark, self.schema).withColumn(
                DELETED_COLUMN, lit(False)
            )
        ]
        return union_with_label(dict(enumerate(segment_dfs)), _LAYER_COLUMN)

    def _current(self, unioned_df: DataFrame, segment_count: int) -> DataFrame:
        latest_df = (
            last_per_key(unioned_df, self.keys, [_LAYER_COLUMN])
            if segment_count > 1
            else unioned_df
        )
        return latest_df.filter(~null_as_false(col(DELETED_COLUMN))).select(
            *self.schema.names
        )

    def _new_segment(self, df: DataFrame) -> dict[str, int]:
        segment = self._folder.new_child("segment")
        try:
            self._write_segment(df, segment.uri)
        except Exception:
            segment.discard()
            raise
        self._own_segments[segment.name] = segment
        return {segment.name: segment.size()}

    def _publish(
        self, version: int, segments: dict[str, int], marks: Mapping | None
    ) -> None:
        entry = self._journal.add(
            version, {"segments": segments, "marks": dict(marks or {})}
        )
        self._own_versions.append((entry, segments))
        if len(self._own_versions) > self.readable_versions:
            self._own_versions.popleft()[0].discard()
            referenced_segments = {
                name
                for _, version_segments in self._own_versions
                for name in version_segments
            }
            for name in self._own_segments.keys() - referenced_segments:
                self._own_segments.pop(name).discard()


class AppendTable:
    """An append-only Parquet table with one subfolder per named batch.

    A batch is written to a hidden staging folder and then renamed, so readers never see a partial batch, and
    a replayed batch is detected by its name. Like Spark's own checkpoints, this requires
    storage with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Location(spark, path)

    def batch_names(self) -> list[str]:
        return self._folder.names()

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df`` unless a batch with this name already exists. Return whether it was appended."""
        batch_folder = self._folder / batch_name
        if batch_folder.exists():
            # A stateful stream commits its state only when the batch is consumed, so consume even a skipped batch.
            df.write.format("noop").mode("append").save()
            return False
        staging_folder = self._folder.new_child("_draft")
        try:
            df.select(*self.schema.names).write.parquet(staging_folder.uri)
        except Exception:
            staging_folder.discard()
            raise
        staging_folder.move_to(batch_folder)
        return True

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._folder.uri, recursiveFileLookup=True
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (self._folder / batch_name).uri
        )
