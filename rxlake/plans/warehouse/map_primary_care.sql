-- Primary-care aggregates summed from presentations to products.
SELECT feed, year_month, region_name, region_code, icb_name, icb_code, vmp_amp, vmp_amp_type,
       sum(quantity) AS quantity, sum(items) AS items, sum(total_quantity) AS total_quantity,
       sum(nic) AS nic, sum(actual_cost) AS actual_cost
FROM primary_care_aggregates JOIN resolve_bnf_codes r ON r.bnf_code = presentation
GROUP BY ALL
