-- Hospital lines above ten times their product's median unit cost.
WITH lines AS (
    SELECT year_month, ods_code, @filled(vmp_snomed_code) AS vmp_code,
           @number(total_quanity_in_vmp_unit) AS total_quantity, @number(indicative_cost) AS actual_cost
    FROM scmd_lines
)
SELECT *, actual_cost::DOUBLE / total_quantity AS unit_cost,
       median(unit_cost) OVER (PARTITION BY vmp_code) AS median_unit_cost, unit_cost / median_unit_cost AS times_median
FROM lines
WHERE vmp_code IS NOT NULL AND total_quantity > 0 AND actual_cost > 0
QUALIFY times_median > 10
