WITH hits AS (
    SELECT unnest(['product_category', 'product_brand', 'payment_method', 'currency']) AS facet,
        unnest([product_category, product_brand, payment_method, currency]) AS facet_value
    FROM stored_sales
    WHERE list_has_all(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+'), ['compact', 'lamp'])
)
SELECT facet, facet_value, count(*) AS hits FROM hits GROUP BY ALL
