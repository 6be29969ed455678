-- Distinct prescribing lines and their surplus copies per month as written.
WITH distinct_lines AS (
    SELECT * EXCLUDE (source_file), count(*) AS copies FROM epd_lines GROUP BY ALL
)
SELECT coalesce(year_month, '') AS year_month, count(*) AS kept_lines, sum(copies - 1)::BIGINT AS dropped_lines,
       sum(@amount(actual_cost)) AS kept_cost, sum((copies - 1)::INT * @amount(actual_cost)) AS dropped_cost
FROM distinct_lines
GROUP BY 1
