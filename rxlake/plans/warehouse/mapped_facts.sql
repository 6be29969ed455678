-- The facts of all feeds with month and product stripped, and whether the crosswalk knows the product.
SELECT *, vmp_amp IN (SELECT snomed_code FROM resolve_snomed_codes) AS known
FROM (
    SELECT * REPLACE (@strip(year_month) AS year_month, @strip(vmp_amp) AS vmp_amp)
    FROM (SELECT * FROM map_primary_care UNION ALL SELECT 'SCMD', * FROM map_secondary_care)
)
