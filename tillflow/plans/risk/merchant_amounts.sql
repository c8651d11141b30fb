-- The payments that have a merchant and an amount.
-- uses: normalize_payments
SELECT * FROM normalize_payments WHERE merchant_id IS NOT NULL AND amount IS NOT NULL
