-- Products without a chapter, and their generic fact rows.
SELECT vmp_amp, bnf_code, bnf_presentation, count(*) FILTER (feed = 'EPD') AS epd_rows,
       count(*) FILTER (feed = 'PCA') AS pca_rows, count(*) FILTER (feed = 'SCMD') AS scmd_rows
FROM (
    SELECT DISTINCT vmp_amp, bnf_code, bnf_presentation
    FROM build_product_dimension
    WHERE coalesce(bnf_chapter, '') = ''
)
LEFT JOIN generic_facts USING (vmp_amp)
GROUP BY ALL
