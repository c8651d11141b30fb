-- uses: latency_samples
SELECT scraped_at, host, bean, sample_value FROM latency_samples WHERE is_above
