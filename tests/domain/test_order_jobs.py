from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import StreamSource
from tests.comparing import collect_sorted_rows
from tillflow.orders.warehouse import OrderWarehouse
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.streaming.runner import await_queries


def order(order_id, revision, *product_ids):
    return {
        "order_id": order_id,
        "revision": revision,
        "order_lines": [
            product_id and {"product_id": product_id} for product_id in product_ids
        ],
    }


def test_new_revision_replaces_entire_order_after_crash_recovery(
    spark, tmp_path, run, output_path
):
    order_source = StreamSource(spark, tmp_path / "feed", TABLE_SCHEMAS["order_events"])
    warehouse = OrderWarehouse(spark, output_path)
    await_queries(
        warehouse.start(
            order_source.deliver(
                [order(1, 1, "a", "b", "c"), order(2, 5, "d"), order(3, 1, "e")]
            ),
            run,
        )
    )

    order_source.deliver(
        [
            order(1, 2, None, "x"),
            order(1, 2, None, "x"),
            order(2, 4, "stale", "stale"),
            order(3, 2),
        ]
    )
    with patch.object(warehouse.orders, "upsert", side_effect=OSError("crashed")):
        with pytest.raises(StreamingQueryException, match="crashed"):
            await_queries(warehouse.start(order_source.stream(), run))
    await_queries(OrderWarehouse(spark, output_path).start(order_source.stream(), run))

    columns = ("order_id", "revision", "line_position", "product_id")
    assert collect_sorted_rows(warehouse.lines.read(), *columns) == [
        (1, 2, 2, "x"),
        (2, 5, 1, "d"),
    ]
    assert collect_sorted_rows(warehouse.read(), *columns) == [
        (1, 2, 2, "x"),
        (2, 5, 1, "d"),
        (3, 2, None, None),
    ]
