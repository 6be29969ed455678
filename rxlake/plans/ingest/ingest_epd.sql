-- Prescribing lines summed to month, place and presentation.
SELECT coalesce(year_month, '') AS year_month,
       coalesce(regional_office_name, '') AS region_name, coalesce(regional_office_code, '') AS region_code,
       coalesce(icb_name, '') AS icb_name, coalesce(icb_code, '') AS icb_code, coalesce(bnf_code, '') AS bnf_code,
       sum(@amount(quantity)) AS quantity, sum(@amount(items)) AS items,
       sum(@amount(total_quantity)) AS total_quantity, sum(@amount(adqusage)) AS adqusage,
       sum(@amount(nic)) AS nic, sum(@amount(actual_cost)) AS actual_cost
FROM epd_lines
GROUP BY 1, 2, 3, 4, 5, 6
