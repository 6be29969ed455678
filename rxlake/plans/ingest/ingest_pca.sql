-- Dispensing lines summed to month, place and presentation.
SELECT coalesce(year_month, '') AS year_month,
       coalesce(region_name, '') AS region_name, coalesce(region_code, '') AS region_code,
       coalesce(icb_name, '') AS icb_name, coalesce(icb_code, '') AS icb_code,
       coalesce(bnf_presentation_code, '') AS bnf_code,
       0::DECIMAL(38, 6) AS quantity, sum(@amount(items)) AS items, sum(@amount(total_quantity)) AS total_quantity,
       0::DECIMAL(38, 6) AS adqusage, sum(@amount(nic)) AS nic, 0::DECIMAL(38, 6) AS actual_cost
FROM pca_lines
GROUP BY 1, 2, 3, 4, 5, 6
