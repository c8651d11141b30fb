-- The distinct request latency samples, and whether each is above the limit.
SELECT DISTINCT *, coalesce(sample_value > 100 AND NOT isnan(sample_value), false) AS is_above
FROM metric_samples
WHERE bean SIMILAR TO 'kafka[.]request<type=Latency, name=Ms(, .+)?><>Value'
