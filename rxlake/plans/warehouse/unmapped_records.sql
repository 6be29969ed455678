-- Aggregate rows whose presentation or trust is unknown.
SELECT feed, year_month, region_name, region_code, icb_name, icb_code, '' AS ods_code, bnf_code AS product_code,
       quantity, items, total_quantity, adqusage, nic, actual_cost
FROM primary_care_aggregates
WHERE presentation NOT IN (SELECT bnf_code FROM resolve_bnf_codes)
UNION ALL
SELECT 'SCMD', year_month, '', '', '', '', ods_code, vmp_code,
       quantity, items, total_quantity, adqusage, nic, actual_cost
FROM ingest_scmd
WHERE ods_code NOT IN (SELECT ods_code FROM trust_boards)
