-- Correlations between the national monthly series of the feeds.
WITH pairs AS (
    SELECT unnest(['epd_cost_pca_nic', 'epd_cost_scmd_cost', 'epd_quantity_scmd_quantity']) AS comparison,
           unnest([e.actual_cost, e.actual_cost, e.total_quantity]) AS x,
           unnest([p.nic, s.actual_cost, s.total_quantity]) AS y
    FROM monthly_totals e
    LEFT JOIN monthly_totals p ON p.month_start = e.month_start AND p.feed = 'PCA'
    LEFT JOIN monthly_totals s ON s.month_start = e.month_start AND s.feed = 'SCMD'
    WHERE e.feed = 'EPD'
)
SELECT comparison, count(y)::INT AS common_months,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson_r
FROM (SELECT unnest(['epd_cost_pca_nic', 'epd_cost_scmd_cost', 'epd_quantity_scmd_quantity']) AS comparison)
LEFT JOIN (SELECT * FROM pairs WHERE y IS NOT NULL) USING (comparison)
GROUP BY comparison
