-- Every distinct sample as each rule that matches it would name it.
-- uses: naming_rules
WITH beans AS (
    SELECT bean, family, place,
        regexp_replace(lower(regexp_replace(bean, '^' || pattern || '$', name)), '[^a-z0-9]+', '_', 'g')
            AS metric_name,
        metric_type,
        coalesce(array_to_string(
            list_sort([regexp_replace(bean, '^' || pattern || '$', label) FOR label IN labels]), ','
        ), '') AS labels
    FROM (SELECT DISTINCT bean FROM metric_samples) JOIN naming_rules ON regexp_full_match(bean, pattern)
)
SELECT scraped_at, host, bean, metric_name, metric_type, labels, sample_value, family, place
FROM (SELECT DISTINCT * FROM metric_samples) JOIN beans USING (bean)
