-- Categorical values outside their allowed set.
WITH judged AS (
    SELECT 'code_crosswalk' AS table_name, 'product_level' AS column_name, product_level AS value,
           product_level IN ('VMP', 'VMPP', 'AMP', 'AMPP') AS allowed
    FROM code_crosswalk
    UNION ALL SELECT 'epd_lines', 'unidentified', unidentified, unidentified IN ('Y', 'N') FROM epd_lines
    UNION ALL SELECT 'pca_lines', 'prep_class', prep_class, prep_class GLOB '0[1-5]' FROM pca_lines
    UNION ALL
    SELECT 'pca_lines', 'prescribed_prep_class', prescribed_prep_class, prescribed_prep_class GLOB '0[1-5]'
    FROM pca_lines
)
SELECT table_name, column_name, count(*) FILTER (NOT filled) AS blank_count,
       count(DISTINCT value) FILTER (filled) AS unique_count, count(*) FILTER (filled AND NOT allowed) AS unknown_count,
       coalesce(array_to_string((list(DISTINCT value ORDER BY value) FILTER (filled AND NOT allowed))[:10], '|'), '')
           AS unknown_values
FROM (SELECT *, @filled(value) IS NOT NULL AS filled FROM judged)
GROUP BY table_name, column_name
