import io
import json
from datetime import date
from unittest.mock import Mock

import pytest

from tests.building import at, make_df
from tests.comparing import collect_sorted_rows
from tests.domain.failures import run_batch_with_crashes
from tests.messages import messages, sale
from tillflow.sales import streams
from tillflow.sales.corrections import open_corrected_totals, start_corrected_totals
from tillflow.sales.decoding import decode_sales
from tillflow.sales.index_sync import poll_warehouse
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.sinks.index import BulkFileIndexSink, SearchClusterIndexSink
from tillflow.sinks.tables import AppendTable
from tillflow.streaming.runner import await_queries

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)


def test_correction_fully_retracts_original_sale(spark, source, run, output_path):
    totals = open_corrected_totals(spark, output_path)

    def start_query():
        return start_corrected_totals(decode_sales(source.stream()), totals, run)

    source.deliver(
        messages(
            sale("kept", 0.1),
            sale("typo", 1e15),
            sale("moved", 3, productCategory=None),
        )
    )
    await_queries(start_query())
    source.deliver(
        messages(
            sale("typo", 0.2),
            sale("moved", 3, "2025-03-02"),
            sale("kept", 0.1),
            first_offset=3,
        )
    )
    run_batch_with_crashes(start_query, run)

    assert collect_sorted_rows(
        totals.read(), "sales_date", "category", "total_sales", "transactions"
    ) == [
        (MARCH_1, "Lighting", 0.3, 2),
        (MARCH_2, "Lighting", 3, 1),
    ]


def test_running_totals_continue_across_crashes(spark, source, run, output_path):
    output = AppendTable(spark, output_path, streams.RUNNING_TOTALS_SCHEMA)

    def start_query():
        return streams.start_running_totals(decode_sales(source.stream()), output, run)

    source.deliver(
        messages(sale("a", 1, productCategory=None), sale("b", 2, "2025-03-02"))
    )
    await_queries(start_query())
    source.deliver(
        messages(
            sale("a", 4, productCategory=None),
            sale("c", 8, "2024-03-01"),
            first_offset=2,
        )
    )
    run_batch_with_crashes(start_query, run)

    assert collect_sorted_rows(
        output.read(), "offset_no", "category_total", "day_total", "month_total"
    ) == [
        (0, 1, 1, 1),
        (1, 2, 2, 3),
        (2, 5, 5, 7),
        (3, 10, 8, 8),
    ]


def test_high_water_mark_advances_only_after_successful_write(spark, output_path):
    shoppers = make_df(spark, TABLE_SCHEMAS["shoppers"], [])
    index = BulkFileIndexSink(spark, f"{output_path}/index")

    def poll(sink, **updated_at):
        rows = [
            {"transaction_id": transaction_id, "updated_at": at(seconds)}
            for transaction_id, seconds in updated_at.items()
        ]
        sales = make_df(spark, TABLE_SCHEMAS["stored_sales"], rows)
        poll_warehouse(sales, shoppers, sink, f"{output_path}/mark", since=at(0))

    failing_sink = Mock(upsert=Mock(side_effect=ConnectionError))
    poll(index, at_the_mark=0, a=1, b=1.000001)
    with pytest.raises(ConnectionError):
        poll(failing_sink, a=2, b=1.000001)
    poll(index, a=2, b=1.000001)
    poll(failing_sink, a=2, b=1.000001)

    documents = collect_sorted_rows(index.read(), "doc_id", "document")
    assert [
        (doc_id, json.loads(document)["poll_no"]) for doc_id, document in documents
    ] == [("a", 2), ("b", 1)]


def test_amount_overflowing_double_can_be_corrected(spark, source, run, output_path):
    totals = open_corrected_totals(spark, output_path)
    results = []
    overflow_sale = sale("typo", 7).replace('"totalAmount": 7', '"totalAmount": 7e999')
    for batch in (
        messages(sale("kept", 1), overflow_sale),
        messages(sale("typo", 7), first_offset=2),
    ):
        await_queries(
            start_corrected_totals(decode_sales(source.deliver(batch)), totals, run)
        )
        results += collect_sorted_rows(totals.read(), "total_sales")

    assert results == [(float("inf"),), (8,)]


def test_sale_is_deleted_from_old_index_when_date_changes(
    spark, output_path, monkeypatch
):
    indexed_keys = set()

    def fake_urlopen(request, timeout):
        for line in map(json.loads, request.data.splitlines()):
            for action in line.keys() & {"index", "delete"}:
                (indexed_keys.add if action == "index" else indexed_keys.discard)(
                    tuple(line[action].values())
                )
        return io.BytesIO(b'{"items": [{"delete": {"_id": "a", "status": 404}}]}')

    # urlopen is only patched in the driver process, so the foreachPartition callback must run there too.
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr(
        type(spark.range(0)), "foreachPartition", lambda df, func: func(df.collect())
    )
    for poll_no, day_offsets in enumerate(
        [{"a": 0, "b": 0}, {"a": 1, "b": 0}, {"a": 2}], 1
    ):
        rows = [
            {
                "transaction_id": transaction_id,
                "transaction_date": at(days=day_offsets[transaction_id]),
                "updated_at": at(poll_no),
            }
            for transaction_id in day_offsets
        ]
        sales = make_df(spark, TABLE_SCHEMAS["stored_sales"], rows)
        shoppers = make_df(spark, TABLE_SCHEMAS["shoppers"], [])
        poll_warehouse(
            sales,
            shoppers,
            SearchClusterIndexSink("http://search.example"),
            output_path,
        )

    assert indexed_keys == {("sales-2025-03-03", "a"), ("sales-2025-03-01", "b")}
