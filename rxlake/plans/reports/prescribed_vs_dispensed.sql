-- Prescribed and dispensed items and list cost side by side.
WITH lines AS (
    SELECT 'epd' AS feed, year_month, icb_code, bnf_code, items, nic FROM epd_lines
    UNION ALL SELECT 'pca', year_month, icb_code, bnf_presentation_code, items, nic FROM pca_lines
), parsed AS (
    SELECT feed, @month(year_month) AS year_month, @filled(icb_code) AS icb_code, @filled(bnf_code) AS bnf_code,
           @amount(items) AS items, @amount(nic) AS nic
    FROM lines
)
SELECT year_month, icb_code, bnf_code,
       CASE WHEN min(feed) = max(feed) THEN min(feed) || '_only' ELSE 'both' END AS presence,
       sum(items) FILTER (feed = 'epd') AS epd_items, sum(items) FILTER (feed = 'pca') AS pca_items,
       sum(CASE feed WHEN 'epd' THEN items ELSE -items END) AS items_gap,
       sum(nic) FILTER (feed = 'epd') AS epd_nic, sum(nic) FILTER (feed = 'pca') AS pca_nic,
       sum(CASE feed WHEN 'epd' THEN nic ELSE -nic END) AS nic_gap
FROM parsed
WHERE year_month IS NOT NULL AND icb_code IS NOT NULL AND bnf_code IS NOT NULL
GROUP BY year_month, icb_code, bnf_code
