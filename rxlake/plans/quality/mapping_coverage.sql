-- The share of the generics in the facts that the dimension has.
SELECT count(*) AS total_keys, count(bnf_code) AS covered_keys,
       100 * covered_keys / greatest(total_keys, 1) AS covered_pct,
       coalesce(array_to_string(min(vmp_amp, 10) FILTER (bnf_code IS NULL), '|'), '') AS missing_examples
FROM (SELECT DISTINCT vmp_amp, vmp_amp_type FROM generic_facts)
LEFT JOIN build_product_dimension USING (vmp_amp, vmp_amp_type)
