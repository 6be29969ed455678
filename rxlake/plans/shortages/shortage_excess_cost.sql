-- Prescribing cost during each episode against the unit cost of the three months before it.
WITH placed AS (
    SELECT *, month_start BETWEEN @first_day(start_month) AND @first_day(end_month) AS during,
           generic_shortage = 0 AND date_diff('month', month_start, @first_day(start_month)) BETWEEN 1 AND 3 AS earlier
    FROM shortage_episodes JOIN product_month_totals ON vmp_amp = vmp AND feed = 'EPD'
), totals AS (
    SELECT vmp, start_month, end_month,
           sum(p.actual_cost) FILTER (during) AS actual_cost, sum(p.total_quantity) FILTER (during) AS total_quantity,
           sum(p.actual_cost) FILTER (earlier) AS cost_before, sum(p.total_quantity) FILTER (earlier) AS quantity_before
    FROM placed p
    GROUP BY vmp, start_month, end_month
    HAVING bool_or(during)
)
SELECT vmp, start_month, end_month, actual_cost, total_quantity,
       CASE WHEN cost_before > 0 AND quantity_before > 0 THEN cost_before::DOUBLE / quantity_before END
           AS baseline_unit_cost,
       CASE WHEN total_quantity > 0 THEN actual_cost::DOUBLE / total_quantity / baseline_unit_cost END AS uplift_ratio,
       CASE WHEN total_quantity > 0 THEN actual_cost - total_quantity * baseline_unit_cost END AS excess_cost
FROM totals
