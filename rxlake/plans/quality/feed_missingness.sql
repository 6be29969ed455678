-- Columns of the raw feeds with blank values.
SELECT *, row_number() OVER (PARTITION BY feed ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM (
    SELECT feed, column_name, count(*) - count(@filled(value)) AS missing_count,
           100 * missing_count / count(*) AS missing_pct
    FROM feed_cells
    GROUP BY feed, column_name
)
WHERE missing_count > 0
