-- uses: first_attempts
SELECT merchant_id, currency,
    count(*) FILTER (NOT is_refund) AS purchases, count(*) FILTER (is_refund) AS refunds,
    sum(if(is_refund, 0, amount)) AS purchase_amount, sum(if(is_refund, amount, 0)) AS refund_amount,
    purchase_amount - refund_amount AS net_amount
FROM (SELECT *, coalesce(lower(transaction_type) = 'refund', false) AS is_refund FROM first_attempts)
WHERE amount IS NOT NULL
GROUP BY merchant_id, currency
