-- Correlations between each product's monthly series in the feeds.
WITH pairs AS (
    SELECT e.vmp_amp, unnest(['epd_cost_pca_nic', 'epd_cost_scmd_cost', 'epd_quantity_scmd_quantity']) AS comparison,
           unnest([e.actual_cost, e.actual_cost, e.total_quantity]) AS x,
           unnest([p.nic, s.actual_cost, s.total_quantity]) AS y
    FROM product_month_totals e
    LEFT JOIN product_month_totals p ON p.vmp_amp = e.vmp_amp AND p.month_start = e.month_start AND p.feed = 'PCA'
    LEFT JOIN product_month_totals s ON s.vmp_amp = e.vmp_amp AND s.month_start = e.month_start AND s.feed = 'SCMD'
    WHERE e.feed = 'EPD'
)
SELECT vmp_amp, comparison, count(*)::INT AS common_months,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson_r
FROM pairs
WHERE y IS NOT NULL
GROUP BY vmp_amp, comparison
