-- Distinct non-empty values per column of the raw feeds.
SELECT feed, column_name, count(DISTINCT nullif(value, '')) AS distinct_count, distinct_count <= 1 AS is_constant
FROM feed_cells
GROUP BY feed, column_name
