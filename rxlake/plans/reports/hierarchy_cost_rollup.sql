-- Monthly cost at each depth of the therapeutic tree.
SELECT feed, year_month, depth,
       coalesce(CASE WHEN depth >= 1 THEN bnf_chapter END, '') AS bnf_chapter,
       coalesce(CASE WHEN depth >= 2 THEN bnf_section END, '') AS bnf_section,
       coalesce(CASE WHEN depth >= 3 THEN bnf_paragraph END, '') AS bnf_paragraph,
       sum(amount) AS cost, coalesce(sum(amount) FILTER (generic_shortage = 1), 0) AS shortage_cost,
       count(DISTINCT vmp_amp) AS products
FROM (
    SELECT *, CASE feed WHEN 'PCA' THEN nic ELSE actual_cost END AS amount, unnest([0, 1, 2, 3]) AS depth
    FROM described_facts
    WHERE @month(year_month) IS NOT NULL
)
GROUP BY 1, 2, 3, 4, 5, 6
