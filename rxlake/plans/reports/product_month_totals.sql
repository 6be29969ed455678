-- Clean facts summed per feed, product and valid month.
SELECT feed, vmp_amp, @first_day(year_month) AS month_start, generic_shortage,
       sum(items) AS items, sum(total_quantity) AS total_quantity, sum(nic) AS nic, sum(actual_cost) AS actual_cost
FROM clean_facts
WHERE @month(year_month) IS NOT NULL
GROUP BY ALL
