-- Monthly list cost in and out of shortage of the five most flagged dispensed products.
SELECT vmp_amp, year_month, coalesce(sum(nic) FILTER (generic_shortage = 0), 0) AS nic_not_in_shortage,
       coalesce(sum(nic) FILTER (generic_shortage = 1), 0) AS nic_in_shortage
FROM clean_facts JOIN product_shortage_ranking USING (vmp_amp)
WHERE feed = 'PCA' AND shortage_rank <= 5 AND @month(year_month) IS NOT NULL
GROUP BY ALL
