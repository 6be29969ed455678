-- Each presentation's product in the newest release that has one.
SELECT bnf_code, vmp_amp, vmp_amp_type, source_file
FROM release_priority_pick JOIN rank_releases USING (source_file)
WHERE vmp_amp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bnf_code ORDER BY rank_by_date) = 1
