-- Repeated lines and repeated natural keys in the raw feeds.
SELECT feed, row_count, row_count - distinct_rows AS duplicate_rows, row_count - distinct_keys AS duplicate_keys,
       row_count = distinct_keys AS key_unique_ok
FROM (
    SELECT 'EPD' AS feed, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM epd_lines)) AS distinct_rows,
           count(DISTINCT (year_month, practice_code, bnf_code, quantity)) AS distinct_keys
    FROM epd_lines
    UNION ALL
    SELECT 'PCA', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM pca_lines)),
           count(DISTINCT (year_month, icb_code, dispenser_account_type, bnf_presentation_code, supplier_name))
    FROM pca_lines
    UNION ALL
    SELECT 'SCMD', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM scmd_lines)),
           count(DISTINCT (year_month, ods_code, vmp_snomed_code))
    FROM scmd_lines
)
