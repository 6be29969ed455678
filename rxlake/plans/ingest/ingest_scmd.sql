-- Hospital lines summed to month, trust and generic.
SELECT coalesce(year_month, '') AS year_month, coalesce(ods_code, '') AS ods_code,
       coalesce(vmp_snomed_code, '') AS vmp_code,
       0::DECIMAL(38, 6) AS quantity, 0::DECIMAL(38, 6) AS items,
       sum(@amount(total_quanity_in_vmp_unit)) AS total_quantity,
       0::DECIMAL(38, 6) AS adqusage, 0::DECIMAL(38, 6) AS nic, sum(@amount(indicative_cost)) AS actual_cost
FROM scmd_lines
GROUP BY 1, 2, 3
