-- Each trust's care board, from the primary list or else the fallback list.
SELECT coalesce(organisation_code, '') AS ods_code, coalesce(high_level_health_geography, '') AS icb_code
FROM trust_register
WHERE source_list IN ('primary', 'fallback')
QUALIFY row_number() OVER (PARTITION BY ods_code ORDER BY source_list DESC, row_ord) = 1
