-- Slope, momentum, acceleration and quarter.
SELECT feed, product_code, month_start, cost,
       CASE WHEN len(h) >= 6 THEN
           list_sum([h[k] * (3.5 - k) FOR k IN range(1, 7)])::DOUBLE / list_sum([(3.5 - k) ^ 2 FOR k IN range(1, 7)])
       END AS trend_slope_6,
       cost::DOUBLE / nullif(h[4], 0) AS momentum_3, cost::DOUBLE / nullif(h[7], 0) AS momentum_6,
       (cost - h[2]) - (h[2] - h[3]) AS acceleration,
       quarter(month_start)::INT AS quarter, 'Q' || quarter(month_start) AS quarter_cat,
       cos(pi() * quarter(month_start) / 2)::INT::DOUBLE AS quarter_cos
FROM cost_history
