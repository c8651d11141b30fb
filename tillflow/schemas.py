"""Input table schemas as DDL strings."""

MESSAGES_SCHEMA = "partition_no bigint, offset_no bigint, received_at timestamp, msg_key string, payload string"

# A message's position in its topic, and the sort key for arrival order.
POSITION_COLUMNS = ("partition_no", "offset_no")
ARRIVAL_ORDER = ("received_at", *POSITION_COLUMNS)

SALES_SCHEMA = (
    "transaction_id string not null, product_id string, product_name string, product_category string, "
    "product_price double, product_quantity int, product_brand string, total_amount double, "
    "currency string, customer_id string, transaction_date timestamp, payment_method string"
)

LOG_LINES_SCHEMA = (
    "log_file string, line_no bigint, host string, line_text string, read_at timestamp"
)

METRIC_SAMPLES_SCHEMA = (
    "scraped_at timestamp, host string, bean string, sample_value double"
)

SHOP_EVENTS_SCHEMA = (
    "event_id bigint, event_time timestamp, received_at timestamp, visitor_id string, customer_id string, "
    "event_type string, product_id string, page_path string, amount double"
)

TABLE_SCHEMAS = {
    "payment_messages": MESSAGES_SCHEMA,
    "payment_reviews": "review_id bigint, transaction_id string, reviewed_at timestamp, is_fraud boolean",
    "sale_messages": MESSAGES_SCHEMA,
    "stored_sales": f"{SALES_SCHEMA}, updated_at timestamp",
    "sales_targets": "period_start date, period_kind string, category string, target_amount double",
    "order_events": (
        "order_id bigint, revision bigint, customer_id string, ordered_at timestamp, currency string, "
        "promo_code string, shipping_cost double, order_lines array<struct<line_no int, product_id string, "
        "quantity int, unit_price double, discount_rate double, tax_rate double>>"
    ),
    "shop_events": SHOP_EVENTS_SCHEMA,
    "shoppers": (
        "customer_id string, segment string, country string, sales_region string, signed_up_at timestamp"
    ),
    "products": (
        "product_id string, product_name string, category string, brand string, "
        "list_price double, unit_cost double"
    ),
    "promotions": (
        "promo_id bigint, promo_code string, category string, starts_at timestamp, ends_at timestamp"
    ),
    "log_lines": LOG_LINES_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "exchange_rates": "currency string, valid_from timestamp, rate double",
}

# Unique keys of the streamed tables. Rows with the same key are duplicates.
TABLE_KEYS = {
    "payment_messages": POSITION_COLUMNS,
    "sale_messages": POSITION_COLUMNS,
    "order_events": ("revision", "order_id"),
    "shop_events": ("event_id",),
    "log_lines": ("log_file", "line_no"),
    "metric_samples": ("scraped_at", "host", "bean"),
}
