-- Provisional hospital totals, replaced by the latest revision where there is one.
WITH provisional AS (
    SELECT @month(year_month) AS month, @filled(ods_code) AS trust, @filled(vmp_snomed_code) AS product,
           sum(@amount(total_quanity_in_vmp_unit)) AS quantity, sum(@amount(indicative_cost)) AS cost
    FROM scmd_lines
    GROUP BY 1, 2, 3
), revised AS (
    SELECT @month(year_month) AS month, @filled(ods_code) AS trust, @filled(vmp_snomed_code) AS product,
           @amount(total_quanity_in_vmp_unit) AS quantity, @amount(indicative_cost) AS cost, published_at
    FROM scmd_revisions
    QUALIFY row_number() OVER (PARTITION BY month, trust, product ORDER BY published_at DESC, row_ord DESC) = 1
)
SELECT month AS year_month, trust AS ods_code, product AS vmp_code,
       coalesce(r.quantity, p.quantity) AS total_quantity, coalesce(r.cost, p.cost) AS actual_cost,
       CASE WHEN r.cost IS NULL THEN 'provisional' WHEN p.cost IS NULL THEN 'inserted' ELSE 'updated' END AS status,
       published_at
FROM provisional p FULL JOIN revised r USING (month, trust, product)
WHERE month IS NOT NULL AND trust IS NOT NULL AND product IS NOT NULL
