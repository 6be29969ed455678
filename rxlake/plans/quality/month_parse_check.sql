-- How the months of each table parse, and which are absent.
WITH written AS (
    SELECT 'epd_lines' AS table_name, year_month FROM epd_lines
    UNION ALL SELECT 'pca_lines', year_month FROM pca_lines
    UNION ALL SELECT 'scmd_lines', year_month FROM scmd_lines
    UNION ALL SELECT 'price_concessions', year_month FROM price_concessions
    UNION ALL SELECT unnest(['epd_lines', 'pca_lines', 'scmd_lines', 'price_concessions']), NULL
), summary AS (
    SELECT table_name, count(filled) AS filled_count, count(month) AS parsed_count,
           list(DISTINCT filled ORDER BY filled) FILTER (month IS NULL AND filled IS NOT NULL) AS bad,
           min(@first_day(month)) AS first_month, max(@first_day(month)) AS last_month, list(DISTINCT month) AS present
    FROM (SELECT table_name, @filled(year_month) AS filled, @month(year_month) AS month FROM written)
    GROUP BY table_name
)
SELECT table_name, filled_count, parsed_count,
       CASE WHEN filled_count = 0 THEN 100 ELSE 100 * parsed_count / filled_count END AS parsed_ok_pct,
       coalesce(array_to_string(bad[:10], '|'), '') AS bad_examples, first_month, last_month,
       coalesce(array_to_string([
           strftime(m, '%Y%m') FOR m IN generate_series(first_month, last_month, INTERVAL 1 MONTH)
           IF NOT list_contains(present, strftime(m, '%Y%m'))
       ], '|'), '') AS absent_months
FROM summary
