"""Generate small input tables that cover the edge cases the schemas allow.

Each table is skewed, with about a third of its rows on one key. Any nullable column may be null, rows are
duplicated, and timestamps are coarse-grained so that ties and exact boundary values are common. The
malformed text is synthetic test data.
"""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import make_arrow_table, at
from tillflow.schemas import TABLE_SCHEMAS

CATEGORIES = [
    "Lighting",
    "Lighting",
    "Lighting",
    "lighting",
    "Lighting ",
    "Café & Tea",
    "",
    None,
]
NAMES = [
    'Compact 24" Desk-Lamp',
    "LAMP, compact\\",
    "Compact Clamp",
    "compact élamp 𠀀lamp",
    "🫖lamp compact",
    "茶 🫖\tBowl",
    "",
    None,
]
AMOUNTS = [19.99, 0.25, 250.5, 1e7, 0.0, -12.75, None]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "{}",
    '[{"transactionId":"in-a-list"}]',
    '{"transactionId":"cut-off","amount":1',
    '{"transactionId":"trailing"} text',
    '{"transactionId":"first"}{"transactionId":"second"}',
    '{"transactionId":"first"},{"transactionId":"second"}',
    "{'transactionId':'single-quotes'}",
    '{"transactionId":"raw\ttab"}',
]
BEANS = [
    "kafka.server<type=Lag, name=Max, clientId=c$1, topic=t\\1, partition=><>Value",
    "kafka.server<type=Link, name=Open, clientId=c, brokerHost=h.example, brokerPort=9><>Value",
    "kafka.coordinator.group<type=Roster, name=Members, extra=1><>Value",
    "kafka.server<type=Flow, name=InPerSecond, b=2, a=1><>Count",
    "kafka.server<type=Flow, name=InPerSec><>Count",
    "kafka.server<type=Read, user=é, client-id=Reader 1><>byte-rate",
    "kafka.server<type=Read, user=u><>throttle-time",
    "kafka.log<type=Shelf, name=Bytes, topic=t, partition=1, rack=r><>Value",
    "kafka.log<type=Sweeper, name=DirtyPercent, disk=d><>Value",
    "kafka.net<type=Calls, name=Wait--Ms, request=, listener=X><>999thPercentile",
    "kafka.net<type=Calls, name=WaitMs, request=Read><>Count",
    "kafka.server<type=Pool, name=IdlePercentAvg><>MeanRate",
    "Kafka.request<type=Latency, name=Ms><>Value",
    "kafka.request<type=Latency, name=Ms><>Value\n",
]
LOG_TEXTS = [
    "[{time}] INFO [Ballot id=4, term=2 id=5,,=x y= a=b=c a-b=1] granted (demo.Ballot)",
    "[{time}] WARN [Pulse  peer=4] Peer TIMEOUT, peer_2 timeouts",
    "[{time}] ERROR moved [1, 2] to é peer",
    "[{time}] FATAL [] ",
    "[{time}] info [Lower] case",
    "[2025-02-30 00:00:00,000] ERROR [Clock] no such day",
    "[clock not set] WARN no bracket",
    "[d1, d2] are mounted",
    "demo.SlowPeerException: timeout after 5 ms",
    "Caused by: demo.store.ShelfFullError",
    "demo.NotAnErrors: peeré",
    "\tat demo.Loop.turn(Loop.java:1)",
    "two\nlines\rin one timeout",
    "",
]


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write every input table to ``output_dir`` as Parquet. The tables are empty if ``seed`` is None."""
    generator = TableGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [] if seed is None else getattr(generator, name)()
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


class TableGenerator(Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a skewed random key: the hot key about a third of the time, and occasionally None."""
        return self.choices(
            [f"{prefix}-0", f"{prefix}-{self.randrange(cardinality)}", None], [7, 12, 1]
        )[0]

    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 20

    def messages(self, payloads: list, time_step: timedelta, num_steps: int) -> list:
        payloads = payloads + MALFORMED_PAYLOADS
        offsets = self.sample(range(len(payloads) * 5 // 4), len(payloads))
        return [
            (
                self.choice([0, 0, 0, 7]),
                offset,
                at(days=11) + time_step * self.randrange(num_steps),
                "key",
                payload,
            )
            for offset, payload in zip(offsets, payloads)
        ]

    def payment_messages(self) -> list:
        def make_payment_payload() -> str:
            seconds = int(at(days=11).timestamp()) + 20 * self.randrange(40)
            amount = round(self.lognormvariate(3, 1.2), 2)
            fields = {
                self.choice(["transactionId", "transaction_id"]): self.key("t", 400),
                self.choice(["userId", "user_id"]): self.key("u", 6),
                self.choice(["merchantId", "merchant_id"]): self.key("m", 5),
                "amount": self.choice(
                    [amount] * 12 + [str(amount), "1e3", "-4", None, True, 7]
                ),
                "transactionTime": self.choice(
                    [seconds, seconds * 1000, str(seconds), "soon", -5, 10**13]
                ),
                "transactionType": self.choice(["purchase", "refund", "REFUND", None]),
                "currency": self.choice(["USD", "usd", None]),
                self.choice(["isInternational", "international"]): self.choice(
                    [True, "FALSE", "yes", None]
                ),
                "IsInternational": self.choice(["True", None]),
                self.choice(["terminal", "a.b", "MerchantId"]): self.choice(
                    [{"amount": 1}, [1], "x"]
                ),
            }
            return json.dumps(fields, indent=self.choice([None, 1]))

        return self.messages(
            [make_payment_payload() for _ in range(500)], timedelta(hours=6), 12
        )

    def payment_reviews(self) -> list:
        labels = [True, False, False, None]
        return [
            (
                review_id,
                f"t-{self.randrange(150)}",
                at(days=self.randrange(12, 17)),
                self.choice(labels),
            )
            for review_id in range(120)
        ]

    def sale_messages(self) -> list:
        times = [
            "T00:00:00Z",
            "T23:59:59.999999Z",
            "T02:00:00.5+05:30",
            "T12:34.549000",
            "T12:34:549000+0000",
        ]
        edge_cases = [
            {"giftNote": None},
            {"productQuantity": 2.0},
            {"productQuantity": 2**31},
            {"productQuantity": 2**31 - 1},
            {"productPrice": "19.90"},
            {"productPrice": 1e-7},
            {"currency": 978},
            {"productName": "🫖" * 255},
            {"productName": "x" * 256},
            {"transactionId": "s-0 "},
            {"transactionDate": "2025-02-29T00:00:00Z"},
            {"transactionDate": "2025-01-01T24:00:00Z"},
            {"transactionDate": "2025-01-01T10:00:00"},
            {"transactionDate": "1969-12-31T23:59:59.9995Z"},
        ]

        def make_sale_payload(overrides: dict) -> str:
            fields = {
                "transactionId": self.key("s", 400),
                "productId": self.key("p", 14),
                "productName": self.choice(NAMES),
                "productCategory": self.choice(CATEGORIES),
                "productQuantity": self.choice([1, -1, None]),
                "totalAmount": self.choice(AMOUNTS),
                "customerId": self.key("c", 25),
                "transactionDate": self.choice(
                    ["2024-01-31", "2025-01-31", "2025-02-01"]
                )
                + self.choice(times),
            }
            return json.dumps(
                fields | overrides,
                ensure_ascii=self.random() < 0.5,
                indent=self.choice([None, None, 1]),
            )

        return self.messages(
            [make_sale_payload(case) for case in [{}] * 200 + edge_cases * 2],
            timedelta(days=-6),
            12,
        )

    def stored_sales(self) -> list:
        # Cover the dates around a leap day, both DST transitions and quarter boundaries.
        start_dates = [(2023, 2, 27), (2023, 3, 31), (2024, 2, 27), (2024, 3, 9)]
        start_dates += [(2024, 6, 30), (2024, 9, 29), (2024, 11, 2)]

        def make_timestamp() -> datetime:
            offset = timedelta(
                hours=self.randrange(72), microseconds=self.choice([0, 0, -1])
            )
            return datetime(*self.choice(start_dates), tzinfo=UTC) + offset

        return [
            {
                "transaction_id": transaction_id,
                "product_id": self.key("p", 14),
                "product_name": self.choice(NAMES),
                "product_category": self.choice(CATEGORIES),
                "product_price": self.choice(AMOUNTS),
                "product_quantity": self.choice([1, 1, 3, 0, None]),
                "total_amount": self.choice(AMOUNTS),
                "currency": self.choice(["USD", "EUR", "EUR", "JPY", "eur", None]),
                "customer_id": self.key("c", 25),
                "transaction_date": make_timestamp() if self.random() < 0.95 else None,
                "updated_at": make_timestamp(),
            }
            for transaction_id in [
                "",
                "  ",
                "🫖",
                "～",
                *(f"s-{number}" for number in range(300)),
            ]
        ]

    def sales_targets(self) -> list:
        periods = [
            (date(2024, 2, 26) + timedelta(days), "day") for days in range(6)
        ] + [(date(2024, 2, 1), "month")]
        return [
            (period_start, period_type, category, self.choice([20.0, 250.0, 0.0, None]))
            for period_start, period_type in periods
            for category in ("Lighting", "Café & Tea", "Unsold")
        ]

    def order_events(self) -> list:
        def make_line() -> dict:
            return {
                "line_no": self.choice([1, 2, 3, None]),
                "product_id": self.key("p", 14),
                "quantity": self.choice([1, 2, 5, None]),
                "unit_price": self.choice([19.99, 0.25, 250.5, None]),
                "discount_rate": self.choice([0.0, -0.1, 0.05, 0.1, 0.25, None]),
                "tax_rate": self.choice([0.2, None]),
            }

        revisions = {
            (self.choice([0, self.randrange(60), self.randrange(60)]), n)
            for n in range(120)
        }
        return self.with_copies(
            [
                (
                    order_id,
                    revision,
                    self.key("c", 25),
                    self.choice(
                        [None, *(at(days=day) for day in range(6)), at(0.9996)]
                    ),
                    "USD",
                    self.choice(["TIDE5", " tide5 ", "HELLO", "", None]),
                    self.choice([6.5, None]),
                    self.choice(
                        [
                            None,
                            [],
                            [None, make_line()],
                            *([make_line() for _ in range(n)] for n in (1, 3, 9)),
                        ]
                    ),
                )
                for order_id, revision in sorted(revisions)
            ]
        )

    def promotions(self) -> list:
        return [
            (
                promo_id,
                self.choice(["TIDE5", "Tide5 ", "HELLO"]),
                self.choice([None, "Lighting"]),
                at(days=self.randrange(1, 4)),
                self.choice([at(days=3), at(days=4), None]),
            )
            for promo_id in range(9)
        ]

    def shoppers(self) -> list:
        column_choices = (["home", "Home", None], ["A", "B", None], ["N", None], [None])
        return [(f"c-{n}", *map(self.choice, column_choices)) for n in range(20)]

    def products(self) -> list:
        return [
            (
                f"p-{n}",
                self.choice(NAMES),
                self.choice(CATEGORIES),
                None,
                9.0,
                self.choice([4.5, 4.5, 0.1, None]),
            )
            for n in range(12)
        ]

    def shop_events(self) -> list:
        event_types = [
            "product_view",
            "add_to_cart",
            "add_to_cart",
            "remove_from_cart",
            "checkout",
            "purchase",
        ]

        def make_event(event_id: int) -> tuple:
            event_time = at(minutes=10 * self.randrange(120, 200))
            delay = timedelta(
                minutes=self.choice([0, 0, 0.00125, 10, -10, 11, 120, -120, 121, 3000])
            )
            return (
                event_id,
                event_time if self.random() < 0.95 else None,
                event_time + delay,
                self.key("v", 30),
                self.choice([f"c-{self.randrange(60)}", *[None] * 9]),
                self.choice([*event_types, *event_types, "PURCHASE", None]),
                self.key("p", 3),
                self.choice(
                    ["/", "/a?x=1", "/a#top?", "/A", "/b", "/c", "?only", None]
                ),
                self.choice(AMOUNTS),
            )

        return self.with_copies([make_event(event_id) for event_id in range(500)])

    def log_lines(self) -> list:
        def make_line(file_no: int, line_no: int) -> tuple:
            logged_at = at(10 * self.randrange(120))
            text = self.choice(LOG_TEXTS).format(
                time=logged_at.strftime("%Y-%m-%d %H:%M:%S,000")
            )
            return (
                f"/logs/é {file_no}.log",
                line_no,
                f"broker-{file_no % 2}",
                text,
                logged_at + timedelta(hours=line_no),
            )

        line_counts = [200, 60, 30, 1, 1, 1]
        rows = [
            make_line(file_no, n)
            for file_no, count in enumerate(line_counts)
            for n in self.sample(range(count + 9), count)
        ]
        long_trace = [
            ("/logs/é 0.log", 300 + n, "broker-0", f"\tat frame{n}", at())
            for n in range(30)
        ]
        return self.with_copies(rows + long_trace)

    def metric_samples(self) -> list:
        def make_series(host: str, bean: str, num_samples: int, values: list) -> list:
            rows, seconds = [], 0
            for _ in range(num_samples):
                seconds += self.choice([10] * 8 + [15, 30, 30.001])
                rows.append((at(seconds), host, bean, self.choice(values)))
            return rows

        latencies = [150.0] * 20 + [900.0, 100.0, 5.0, None, float("nan")]
        rows = make_series(
            "broker-0",
            "kafka.request<type=Latency, name=Ms, request=Write><>Value",
            150,
            latencies,
        )
        for host in ("broker-0", "broker-1", "controller-1"):
            rows += make_series(
                host, "kafka.request<type=Latency, name=Ms><>Value", 50, latencies
            )
        for name in ("WorkerPool", "workerpool"):
            idle_ratios = [0.1, 0.1, 0.1, 0.2, 0.5, None, float("nan")]
            rows += make_series(
                "broker2",
                f"kafka.server<type={name}, name=IdlePercent><>MeanRate",
                60,
                idle_ratios,
            )
        for bean in BEANS:
            rows += make_series(
                "controller-1", bean, 12, [1.0, 5.0, 20.0, 20.0, None, float("nan")]
            )
        return self.with_copies(rows + make_series("lonely", BEANS[0], 1, [1.0]))

    def exchange_rates(self) -> list:
        start_times = [
            datetime(*day, tzinfo=UTC)
            for day in [(2023, 3, 31), (2024, 3, 9), (2024, 6, 30)]
        ]
        rates = [0.5, 1.25, 2.0, 3.0, 0.0, -1.0, None, float("nan"), float("inf")]
        return self.with_copies(
            [
                (currency, start_time + timedelta(hours=hour), self.choice(rates))
                for currency in ("EUR", "EUR ", "JPY", "USD")
                for start_time in start_times
                for hour in self.sample(range(60), 12)
            ]
        )
