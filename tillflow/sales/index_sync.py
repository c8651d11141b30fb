"""Incremental sync of changed sales from the warehouse to daily search indices."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from tillflow.functions.json_values import ISO_MILLIS, to_json_object
from tillflow.functions.times import to_micros, utc_date
from tillflow.sales.decoding import SALE_COLUMNS
from tillflow.sales.enrichment import with_shopper
from tillflow.sinks.index import IndexSink, build_daily_index_name, documents
from tillflow.sinks.layout import repartition_by_day
from tillflow.sinks.tables import KeyedTable
from tillflow.storage import Journal, Location, materialize

INDEX_PREFIX = "sales"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DOC_LOCATIONS_SCHEMA = "doc_id string, index_name string"
_DOC_LOCATION_KEY = ["doc_id", "index_name"]


def index_timestamp() -> Column:
    """Return the timestamp used to index a stored sale: ``transaction_date``, falling back to ``updated_at``."""
    return coalesce("transaction_date", "updated_at")


def poll_warehouse(
    sales: DataFrame,
    shoppers: DataFrame,
    index: IndexSink,
    state_dir: str,
    *,
    since: datetime = EPOCH,
) -> None:
    """Index the sales updated after the saved high-water mark, which defaults to ``since`` on the first poll.

    The high-water mark advances only after the documents are written, so the next poll retries a failed one.
    Both ``updated_at`` bounds are pushed down to the source, whether it is Parquet or a database. A sale
    whose date was corrected is deleted from its previous daily index.
    """
    journal = Journal(Location(sales.sparkSession, state_dir))
    last_poll_no, checkpoint = journal.latest()
    poll_no = last_poll_no + 1
    high_water_mark = checkpoint.get("updated_at_micros", to_micros(since - EPOCH))

    changed = sales.filter(col("updated_at") > timestamp_micros(lit(high_water_mark)))
    max_updated_at = changed.agg(unix_micros(F.max("updated_at"))).first()[0]
    if max_updated_at is not None:
        # Rows updated during this poll are picked up by the next one.
        batch = changed.filter(
            col("updated_at") <= timestamp_micros(lit(max_updated_at))
        )
        location_table = KeyedTable(
            sales.sparkSession,
            f"{state_dir}/_index/placements",
            _DOC_LOCATIONS_SCHEMA,
            _DOC_LOCATION_KEY,
        )
        locations = batch.select("transaction_id", _index_name()).toDF(
            *_DOC_LOCATION_KEY
        )
        # Record locations before writing the documents, so a failed poll leaves no untracked copies.
        stale_locations = materialize(
            location_table.read_for(locations.select("doc_id")).join(
                locations, _DOC_LOCATION_KEY, "left_anti"
            ),
            "moved",
        )
        location_table.upsert(locations)
        index.upsert(_build_daily_documents(batch, shoppers, poll_no))
        index.withdraw(stale_locations)
        high_water_mark = max_updated_at
    journal.add(poll_no, {"updated_at_micros": high_water_mark})


def _index_name() -> Column:
    return build_daily_index_name(INDEX_PREFIX, index_timestamp(), "yyyy-MM-dd")


def _build_daily_documents(
    sales: DataFrame, shoppers: DataFrame, poll_no: int
) -> DataFrame:
    return documents(
        repartition_by_day(
            with_shopper(sales, shoppers, "segment"),
            utc_date(index_timestamp()),
            "transaction_id",
        ),
        _index_name(),
        col("transaction_id"),
        to_json_object(
            *SALE_COLUMNS,
            "updated_at",
            "segment",
            lit(poll_no).alias("poll_no"),
            time_format=ISO_MILLIS,
        ),
    )
