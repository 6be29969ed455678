-- Every value of the raw feeds as a row, and whether its column is a measure.
SELECT feed, column_name, value,
       column_name IN ('quantity', 'items', 'total_quantity', 'adqusage', 'nic', 'actual_cost',
                       'total_quanity_in_vmp_unit', 'indicative_cost') AS is_measure
FROM (
    SELECT 'EPD' AS feed, *
    FROM epd_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    SELECT 'PCA', * FROM pca_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    SELECT 'SCMD', * FROM scmd_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
