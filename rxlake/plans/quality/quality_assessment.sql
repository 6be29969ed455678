-- Size, columns with gaps and duplicates of the generic facts and the dimension.
WITH records AS (
    SELECT feed AS dataset, [year_month, region_name, region_code, icb_name, icb_code, vmp_amp, vmp_amp_type] AS id,
           [quantity, items, total_quantity, nic, actual_cost, generic_shortage]::VARCHAR[] AS rest
    FROM generic_facts
    UNION ALL
    SELECT 'MAP', [vmp_amp, vmp_amp_type],
           [bnf_presentation, bnf_chapter, bnf_chapter_code, bnf_section, bnf_section_code, bnf_paragraph,
            bnf_paragraph_code, bnf_subparagraph, bnf_subparagraph_code, bnf_chemical_substance,
            bnf_chemical_substance_code]
    FROM build_product_dimension
), cells AS (
    SELECT dataset, unnest(range(13)) AS place, unnest(id || rest) AS value FROM records
)
SELECT dataset, count(id) AS row_count, 13 AS column_count,
       (SELECT count(DISTINCT place)::INT FROM cells WHERE dataset = d.dataset AND @filled(value) IS NULL)
           AS columns_with_missing,
       count(id) - count(DISTINCT id || rest) AS duplicate_rows, count(id) - count(DISTINCT id) AS duplicate_keys
FROM (SELECT unnest(['EPD', 'PCA', 'SCMD', 'MAP']) AS dataset) d LEFT JOIN records USING (dataset)
GROUP BY dataset
