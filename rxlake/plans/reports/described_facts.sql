-- Clean facts with the names of their product, where the dimension has it.
SELECT *
FROM clean_facts
LEFT JOIN (
    SELECT DISTINCT vmp_amp, bnf_chapter, bnf_section, bnf_paragraph, bnf_chemical_substance_code, bnf_presentation
    FROM build_product_dimension
) USING (vmp_amp)
