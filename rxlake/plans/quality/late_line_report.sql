-- Lines and cost per feed and month, and those delivered in a later month's file.
WITH lines AS (
    SELECT 'EPD' AS feed, year_month, source_file, actual_cost AS amount FROM epd_lines
    UNION ALL SELECT 'PCA', year_month, source_file, nic FROM pca_lines
    UNION ALL SELECT 'SCMD', year_month, source_file, indicative_cost FROM scmd_lines
), dated AS (
    SELECT feed, @month(year_month) AS month, regexp_extract(source_file, '[0-9]{4}(0[1-9]|1[0-2])') AS period,
           @month(period) AS delivered, @amount(amount) AS line_cost,
           greatest(date_diff('month', @first_day(month), @first_day(delivered)), 0)::INT AS delay
    FROM lines
)
SELECT feed, month AS year_month, count(*) AS line_count, count(*) FILTER (delay > 0) AS late_lines,
       sum(line_cost) AS cost, coalesce(sum(line_cost) FILTER (delay > 0), 0) AS late_cost,
       max(delay) AS longest_delay_months
FROM dated
WHERE month IS NOT NULL
GROUP BY feed, month
