"""Streaming job that upserts order revisions into the orders and order lines tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.rows import last_per_key
from tillflow.session import cached
from tillflow.sinks.tables import KeyedTable
from tillflow.streaming.runner import StreamRun, start_foreach_batch

_ORDERS_SCHEMA = (
    "order_id bigint, revision bigint, customer_id string, ordered_at timestamp, currency string, "
    "promo_code string, shipping_cost double"
)
_ORDER_LINES_SCHEMA = (
    "order_id bigint, line_position int, revision bigint, line_no int, product_id string, quantity int, "
    "unit_price double, discount_rate double, tax_rate double"
)


class OrderWarehouse:
    """Maintains the ``orders`` and ``order_lines`` tables under a directory, creating them if they do not exist."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.orders = KeyedTable(
            spark, f"{base_dir}/orders", _ORDERS_SCHEMA, ["order_id"]
        )
        self.lines = KeyedTable(
            spark,
            f"{base_dir}/order_lines",
            _ORDER_LINES_SCHEMA,
            ["order_id", "line_position"],
        )
        self.orders.create()
        self.lines.create()

    def start(self, order_events: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a stream that applies each micro-batch. Revisions may arrive out of order and arbitrarily late."""
        return start_foreach_batch(
            order_events, run, lambda batch, _: self.apply(batch)
        )

    def apply(self, order_events: DataFrame) -> None:
        """Upsert each order that is new or has a higher revision in ``order_events``, replacing all its lines.

        The orders table acts as the commit marker, so it is written last. After a failure between the two writes,
        the same revisions still count as new, and the retry rewrites their lines.
        """
        stored_revisions = self.orders.read_for(order_events.select("order_id")).select(
            "order_id", "revision"
        )
        is_stale = (col("order_id") == col("stored_id")) & (
            col("revision") <= col("stored_revision")
        )
        latest_events = last_per_key(order_events, ["order_id"], ["revision"])
        with cached(
            latest_events.join(
                stored_revisions.toDF("stored_id", "stored_revision"),
                is_stale,
                "left_anti",
            )
        ) as changed_orders:
            lines = _explode_order_lines(changed_orders)
            removed_lines = self.lines.read_for(changed_orders.select("order_id")).join(
                lines, self.lines.keys, "left_anti"
            )
            self.lines.upsert(lines, delete=removed_lines)
            self.orders.upsert(changed_orders)

    def read(self) -> DataFrame:
        """Return orders left-joined to their lines. An order without lines yields one row with null line columns."""
        return self.orders.read().join(
            self.lines.read(), ["order_id", "revision"], "left"
        )


def _explode_order_lines(orders: DataFrame) -> DataFrame:
    exploded_lines = orders.select(
        "order_id", "revision", posexplode("order_lines").alias("place", "line")
    )
    return exploded_lines.filter(col("line").isNotNull()).select(
        "order_id", (col("place") + 1).alias("line_position"), "revision", "line.*"
    )
