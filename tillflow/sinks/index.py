"""Search index sinks that write JSON documents, keyed by id, to bulk files or a live search cluster."""

import json
import time
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Protocol
from urllib import request
from urllib.error import HTTPError

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from tillflow.functions.json_values import to_json_object
from tillflow.functions.times import utc_date
from tillflow.operators.rows import with_computed
from tillflow.session import register_module_by_value
from tillflow.sinks.layout import batched_file_listing
from tillflow.sinks.tables import DELETED_COLUMN, KeyedTable

DOCUMENT_SCHEMA = "index_name string, doc_id string, document string"

# The prefix of every action line in a bulk file.
_ACTION_PREFIX = '{"index":{"_index":'
_RETRYABLE_STATUSES = (429, 502, 503, 504)

register_module_by_value(__name__)


def documents(
    df: DataFrame, index_name: Column, doc_id: Column, document: Column
) -> DataFrame:
    """Project ``df`` to the ``DOCUMENT_SCHEMA`` columns that index sinks expect."""
    return df.select(
        index_name.alias("index_name"),
        doc_id.cast("string").alias("doc_id"),
        document.alias("document"),
    )


def build_daily_index_name(
    prefix: str, time_column: Column | str, date_format: str
) -> Column:
    """Build the daily index name from ``prefix`` and the UTC date of ``time_column``."""
    return concat(lit(f"{prefix}-"), F.date_format(utc_date(time_column), date_format))


def index_day(prefix: str) -> Column:
    """Extract the date suffix from the ``index_name`` of a daily index."""
    return substr(col("index_name"), lit(len(prefix) + 2))


def _build_bulk_action(action_name: str) -> Column:
    return to_json_object(
        struct(col("index_name").alias("_index"), col("doc_id").alias("_id")).alias(
            action_name
        )
    )


def _build_bulk_entry() -> Column:
    """Build a document's two lines in the bulk format: the action, then the document itself."""
    return concat_ws("\n", _build_bulk_action("index"), "document").alias("entry")


class IndexSink(Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Write rows produced by ``documents``, replacing any documents with the same ids."""

    def refresh(self, df: DataFrame) -> None:
        """Like ``upsert``, but for jobs that may be rerun over documents that are already indexed."""

    def withdraw(self, moved_documents: DataFrame) -> None:
        """Delete each ``doc_id`` from its previous ``index_name`` after it has moved to another index."""


class BulkFileIndexSink(KeyedTable):
    """Stores documents in bulk files, with one folder per index in each of the ``segment_folders``.

    To populate a search cluster, load those segments oldest first. The table's path is a stable alias:
    ``replace`` builds a new segment and switches readers to it only once it is complete. Writes keep the
    input partitioning, so input that spans many indices should already be clustered by index.
    """

    # Compaction rereads the documents as text, shuffles them twice, and reclaims no space for append-only
    # data. So it is deferred until there are four segments of similar size instead of two.
    merge_ratio = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DOCUMENT_SCHEMA, ["doc_id"])

    def read(self, document_schema: str | None = None) -> DataFrame:
        """Read the current documents. A DDL ``document_schema`` parses them into structs and shuffles only its fields."""
        if document_schema is None:
            return super().read()
        segment_dfs = self._layers()
        return self._current(
            self._stacked(segment_dfs).withColumn(
                "document", from_json("document", document_schema)
            ),
            len(segment_dfs),
        )

    def withdraw(self, moved_documents: DataFrame) -> None:
        """No-op: ids are unique across all indices in this sink, so the upsert already superseded the old copy."""

    def _arranged(self, shuffled_df: DataFrame) -> DataFrame:
        return shuffled_df.hint("rebalance", "index_name")

    def _write_segment(self, df: DataFrame, folder: str) -> None:
        df.select("index_name", _build_bulk_entry()).write.partitionBy(
            "index_name"
        ).text(folder)

    def _read_segment(self, folder: str) -> DataFrame:
        # Delimiting records by the action prefix keeps each entry's two lines together across file splits.
        with batched_file_listing(self.spark):
            entries = self.spark.read.text(
                folder, lineSep=f"\n{_ACTION_PREFIX}", recursiveFileLookup=True
            )
        first_line = substring_index("value", "\n", 1)
        action = when(first_line.startswith(_ACTION_PREFIX), first_line).otherwise(
            concat(lit(_ACTION_PREFIX), first_line)
        )
        action_metadata = from_json(
            action, "index struct<_index: string, _id: string>"
        )["index"]
        document = substring_index(substring_index("value", "\n", 2), "\n", -1)
        entries = with_computed(entries, "target", action_metadata)
        documents_df = documents(
            entries, col("target._index"), col("target._id"), document
        )
        return documents_df.withColumn(DELETED_COLUMN, lit(False))


class SearchClusterIndexSink:
    """Sends documents from the executors to the ``_bulk`` endpoint of Elasticsearch or OpenSearch."""

    def __init__(self, url: str, *, request_bytes: int = 5 << 20, retries: int = 5):
        self._send = partial(
            send_bulk, f"{url.rstrip('/')}/_bulk", request_bytes, retries
        )

    def upsert(self, df: DataFrame) -> None:
        df.select(_build_bulk_entry()).foreachPartition(self._send)

    refresh = upsert

    def withdraw(self, moved_documents: DataFrame) -> None:
        moved_documents.select(
            _build_bulk_action("delete").alias("entry")
        ).foreachPartition(self._send)


def send_bulk(
    endpoint: str, request_bytes: int, retries: int, entries: Iterable[Row]
) -> None:
    """Post one partition's entries, with exponential backoff on retryable statuses. Other errors fail the task."""
    for body in _iter_request_bodies(entries, request_bytes):
        for attempt in range(retries + 1):
            if _post_bulk_request(endpoint, body):
                break
            if attempt == retries:
                raise ConnectionError(
                    f"the search cluster was still busy after {retries} retries"
                )
            time.sleep(0.2 * 2**attempt)


def _iter_request_bodies(entries: Iterable[Row], request_bytes: int) -> Iterator[bytes]:
    body = bytearray()
    for row in entries:
        body += f"{row.entry}\n".encode()
        if len(body) >= request_bytes:
            yield bytes(body)
            body.clear()
    if body:
        yield bytes(body)


def _post_bulk_request(endpoint: str, body: bytes) -> bool:
    """Post a bulk request. Return True if all documents were accepted, or False if it should be retried."""
    bulk_request = request.Request(
        endpoint, body, {"Content-Type": "application/x-ndjson"}
    )
    try:
        with request.urlopen(bulk_request, timeout=120) as response:
            results = (
                result
                for item in json.load(response)["items"]
                for result in item.values()
            )
            failures = [result for result in results if "error" in result]
    except HTTPError as error:
        if error.code in _RETRYABLE_STATUSES:
            return False
        raise
    for failure in failures:
        if failure["status"] not in _RETRYABLE_STATUSES:
            raise ValueError(
                f"document {failure['_id']} was refused: {failure['error']}"
            )
    return not failures


def create_index_sink(spark: SparkSession, address: str) -> IndexSink:
    """Create a search cluster sink for an ``http(s)://`` address, or a bulk file sink otherwise."""
    if address.startswith(("http://", "https://")):
        return SearchClusterIndexSink(address)
    return BulkFileIndexSink(spark, address)
