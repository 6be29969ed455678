-- Supplier shares of each generic's monthly dispensed quantity.
WITH lines AS (
    SELECT @filled(generic_bnf_equivalent_code) AS generic_code, @month(year_month) AS year_month,
           lower(@filled(supplier_name)) AS supplier, @number(total_quantity) AS quantity
    FROM pca_lines
), shares AS (
    SELECT generic_code, year_month, supplier, sum(quantity) AS supplied,
           sum(quantity)::DOUBLE / sum(sum(quantity)) OVER (PARTITION BY generic_code, year_month) AS part
    FROM lines
    WHERE generic_code IS NOT NULL AND year_month IS NOT NULL AND supplier IS NOT NULL AND quantity > 0
    GROUP BY generic_code, year_month, supplier
)
SELECT generic_code, year_month, sum(supplied) AS total_quantity, count(*) AS suppliers,
       first(supplier ORDER BY supplied DESC, supplier) AS top_supplier, max(part) AS top_share,
       sum(part * part) AS concentration
FROM shares
GROUP BY generic_code, year_month
