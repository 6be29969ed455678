-- Each month of a cost series with the list `h` of its costs so far, latest first.
SELECT *, list_reverse(list(cost) OVER (PARTITION BY feed, product_code ORDER BY month_start)) AS h
FROM monthly_cost_series
