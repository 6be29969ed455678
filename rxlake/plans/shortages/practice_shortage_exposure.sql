-- Each practice's monthly prescribing, and the part of it in shortage.
WITH lines AS (
    SELECT @filled(practice_code) AS practice, @month(year_month) AS month, @strip(bnf_code) AS presentation,
           @amount(items) AS line_items, @amount(actual_cost) AS line_cost
    FROM epd_lines
)
SELECT practice AS practice_code, month AS year_month, sum(line_items) AS items, sum(line_cost) AS actual_cost,
       coalesce(sum(line_items) FILTER (short_generic IS NOT NULL), 0) AS shortage_items,
       coalesce(sum(line_cost) FILTER (short_generic IS NOT NULL), 0) AS shortage_cost,
       count(DISTINCT short_generic) AS shortage_products,
       CASE WHEN items = 0 THEN 0 ELSE 100 * shortage_items::DOUBLE / items END AS shortage_item_pct
FROM lines LEFT JOIN presentations_in_shortage USING (month, presentation)
WHERE practice IS NOT NULL AND month IS NOT NULL
GROUP BY practice, month
