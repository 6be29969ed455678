-- Each product's monthly cost, with gaps filled from the month before.
WITH lines AS (
    SELECT 'EPD' AS feed, bnf_code AS code, year_month, actual_cost AS amount FROM epd_lines
    UNION ALL SELECT 'PCA', bnf_presentation_code, year_month, nic FROM pca_lines
    UNION ALL SELECT 'SCMD', vmp_snomed_code, year_month, indicative_cost FROM scmd_lines
), observed AS (
    SELECT feed, product_code, @first_day(month) AS month_start, sum(@amount(amount)) AS total
    FROM (SELECT *, @filled(code) AS product_code, @month(year_month) AS month FROM lines)
    WHERE product_code IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT feed, product_code,
           unnest(generate_series(min(o.month_start), max(o.month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed o
    GROUP BY feed, product_code
)
SELECT feed, product_code, month_start,
       last_value(total IGNORE NULLS) OVER (PARTITION BY feed, product_code ORDER BY month_start) AS cost,
       total IS NULL AS is_filled
FROM calendar LEFT JOIN observed USING (feed, product_code, month_start)
