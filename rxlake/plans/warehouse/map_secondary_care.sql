-- The hospital aggregate summed from trusts to care boards.
SELECT year_month, region_name, region_code, icb_name, icb_code, vmp_code AS vmp_amp, 'VMP' AS vmp_amp_type,
       sum(quantity) AS quantity, sum(items) AS items, sum(total_quantity) AS total_quantity,
       sum(nic) AS nic, sum(actual_cost) AS actual_cost
FROM ingest_scmd JOIN trust_boards USING (ods_code) LEFT JOIN care_board_geography USING (icb_code)
GROUP BY 1, 2, 3, 4, 5, 6
