"""Sale and payment message builders for tests."""

import json

from tests.building import at


def sale(
    transaction_id: str = "t-1", total: float = 10.0, day: str = "2025-03-01", **fields
) -> str:
    base_fields = {
        "transactionId": transaction_id,
        "productCategory": "Lighting",
        "totalAmount": total,
        "transactionDate": f"{day}T12:00:00Z",
    }
    return json.dumps(base_fields | fields, ensure_ascii=False)


def make_payment_message(
    transaction_id: str | None = "t-1",
    amount: object = 10.0,
    merchant: str = "m",
    **fields,
) -> str:
    return json.dumps(
        {"transactionId": transaction_id, "merchantId": merchant, "amount": amount}
        | fields
    )


def messages(*payloads: str | None, first_offset: int = 0) -> list[tuple]:
    """Wrap payloads as messages in a single partition, with consecutive offsets and timestamps one second apart."""
    return [
        (0, offset, at(offset), None, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
