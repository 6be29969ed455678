-- Earlier costs, and the absolute and relative change since then.
SELECT feed, product_code, month_start, cost,
       h[2] AS value_lag_1, h[3] AS value_lag_2, h[4] AS value_lag_3, h[7] AS value_lag_6, h[13] AS value_lag_12,
       cost - h[2] AS value_diff_lag_1, cost - h[3] AS value_diff_lag_2, cost - h[4] AS value_diff_lag_3,
       cost - h[7] AS value_diff_lag_6, cost - h[13] AS value_diff_lag_12,
       value_diff_lag_1::DOUBLE / nullif(value_lag_1, 0) AS value_pct_change_lag_1,
       value_diff_lag_2::DOUBLE / nullif(value_lag_2, 0) AS value_pct_change_lag_2,
       value_diff_lag_3::DOUBLE / nullif(value_lag_3, 0) AS value_pct_change_lag_3,
       value_diff_lag_6::DOUBLE / nullif(value_lag_6, 0) AS value_pct_change_lag_6,
       value_diff_lag_12::DOUBLE / nullif(value_lag_12, 0) AS value_pct_change_lag_12
FROM cost_history
