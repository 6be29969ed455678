-- Summaries of the last three months, and the cost against trailing minimums and means.
SELECT feed, product_code, month_start, cost,
       list_sum(h3)::DOUBLE / 3 AS value_mean_3, h3[3]::DOUBLE AS value_max_3, h3[2]::DOUBLE AS value_median_3,
       (h3[1] + h3[2])::DOUBLE / 2 AS value_q25_3, (h3[2] + h3[3])::DOUBLE / 2 AS value_q75_3,
       cost::DOUBLE / nullif(list_min(h3), 0) AS value_vs_min_3,
       cost::DOUBLE / nullif(list_min(h6), 0) AS value_vs_min_6,
       cost::DOUBLE / nullif(list_min(h12), 0) AS value_vs_min_12,
       3 * cost::DOUBLE / nullif(list_sum(h3), 0) AS value_vs_mean_3,
       6 * cost::DOUBLE / nullif(list_sum(h6), 0) AS value_vs_mean_6,
       12 * cost::DOUBLE / nullif(list_sum(h12), 0) AS value_vs_mean_12
FROM (
    SELECT *, CASE WHEN len(h) >= 3 THEN list_sort(h[:3]) END AS h3, CASE WHEN len(h) >= 6 THEN h[:6] END AS h6,
           CASE WHEN len(h) >= 12 THEN h[:12] END AS h12
    FROM cost_history
)
