-- National totals per feed and valid month.
SELECT feed, month_start, sum(items) AS items, sum(total_quantity) AS total_quantity, sum(nic) AS nic,
       sum(actual_cost) AS actual_cost
FROM product_month_totals
GROUP BY ALL
