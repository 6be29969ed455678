-- The dispensing aggregate rebuilt in full, with the files behind each row.
SELECT coalesce(year_month, '') AS year_month,
       coalesce(region_name, '') AS region_name, coalesce(region_code, '') AS region_code,
       coalesce(icb_name, '') AS icb_name, coalesce(icb_code, '') AS icb_code,
       coalesce(bnf_presentation_code, '') AS bnf_code,
       sum(@amount(items)) AS items, sum(@amount(total_quantity)) AS total_quantity, sum(@amount(nic)) AS nic,
       count(*) AS line_count, min(source_file) AS first_file, max(source_file) AS last_file
FROM pca_lines
GROUP BY 1, 2, 3, 4, 5, 6
