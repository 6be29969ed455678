-- The products in the facts with their presentation and its place in the newest hierarchy.
WITH snapshot AS (
    SELECT *, @padded(code) AS padded
    FROM (SELECT *, @filled(bnf_presentation_code) AS code FROM bnf_hierarchy)
    WHERE source_file = (
        SELECT max(source_file) FROM bnf_hierarchy WHERE source_file GLOB 'bnf_code_current_*_version_88.csv'
    )
    QUALIFY row_number() OVER (PARTITION BY padded ORDER BY row_ord) = 1
)
SELECT vmp_amp, vmp_amp_type, bnf_code, padded AS bnf_presentation_code, bnf_presentation, year_month,
       bnf_chapter, bnf_chapter_code, bnf_section, bnf_section_code, bnf_paragraph, bnf_paragraph_code,
       bnf_subparagraph, bnf_subparagraph_code, bnf_chemical_substance, bnf_chemical_substance_code,
       bnf_presentation AS product_code
FROM (SELECT DISTINCT vmp_amp, vmp_amp_type FROM mapped_facts)
JOIN resolve_snomed_codes ON snomed_code = vmp_amp
LEFT JOIN snapshot ON padded = @padded(bnf_code)
