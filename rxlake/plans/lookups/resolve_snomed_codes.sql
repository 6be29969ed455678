-- Each product's presentation in the most recently saved release that has one.
SELECT product AS snomed_code, presentation AS bnf_code, source_file
FROM (SELECT *, @code(snomed_code) AS product, @code(bnf_code) AS presentation FROM code_crosswalk)
WHERE product IS NOT NULL AND presentation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product ORDER BY file_modified_at DESC, source_file DESC, row_ord) = 1
