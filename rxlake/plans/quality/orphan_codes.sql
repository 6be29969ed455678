-- Each clean feed's codes and types against the dimension.
WITH used AS (
    SELECT DISTINCT feed, vmp_amp, vmp_amp_type, vmp_amp NOT IN (SELECT vmp_amp FROM build_product_dimension) AS orphan
    FROM clean_facts
)
SELECT feed, count(DISTINCT vmp_amp) AS unique_codes, count(DISTINCT vmp_amp) FILTER (orphan) AS unmatched_codes,
       100 * unmatched_codes / greatest(unique_codes, 1) AS unmatched_pct,
       coalesce(array_to_string((list(DISTINCT vmp_amp ORDER BY vmp_amp) FILTER (orphan))[:10], '|'), '')
           AS sample_unmatched,
       count(vmp_amp) AS in_src, (SELECT count(*) FROM build_product_dimension) AS in_map, count(bnf_code) AS in_both,
       100 * in_both / greatest(in_src, 1) AS consistency_pct
FROM feed_names LEFT JOIN used USING (feed) LEFT JOIN build_product_dimension USING (vmp_amp, vmp_amp_type)
GROUP BY feed
