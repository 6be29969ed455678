-- One product per release and presentation: generics first, then the smallest code.
SELECT source_file, bnf_code,
       CASE WHEN snomed_code NOT IN ('', 'nan', 'None') THEN snomed_code END AS vmp_amp,
       upper(@strip(product_level)) AS vmp_amp_type
FROM code_crosswalk
WHERE vmp_amp_type IN ('VMP', 'AMP') AND bnf_code NOT IN ('', 'nan', 'None')
QUALIFY row_number() OVER (PARTITION BY source_file, bnf_code ORDER BY vmp_amp_type DESC, vmp_amp NULLS LAST) = 1
