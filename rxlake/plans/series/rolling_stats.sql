-- Three-month mean and standard deviation, and the monthly change.
SELECT feed, product_code, month_start, cost,
       CASE WHEN len(h) >= 3 THEN list_avg(h[:3])::DOUBLE END AS rolling_mean,
       CASE WHEN len(h) >= 3 THEN list_stddev_samp(h[:3]) END AS rolling_std, cost - h[2] AS first_difference
FROM cost_history
