-- uses: dated_sales
SELECT ((transaction_date AT TIME ZONE 'America/New_York') - INTERVAL 6 HOUR)::DATE AS business_date,
    count(*) AS sale_count, sum(amount) AS total_sales
FROM dated_sales GROUP BY ALL
