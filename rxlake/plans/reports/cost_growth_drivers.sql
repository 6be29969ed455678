-- Each chapter's change in cost since a year before, split into volume, price and range.
WITH sums AS (
    SELECT feed, year_month::INT AS month, vmp_amp, coalesce(bnf_chapter, '') AS bnf_chapter,
           sum(CASE feed WHEN 'PCA' THEN nic ELSE actual_cost END) AS cost, sum(total_quantity) AS quantity,
           max(generic_shortage) AS short
    FROM described_facts
    WHERE @month(year_month) IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (month + 100 AS month) FROM sums),
products AS (
    SELECT feed, month, bnf_chapter, coalesce(sums.cost, 0) AS cost, coalesce(earlier.cost, 0) AS prior_cost,
           coalesce(sums.quantity > 0 AND earlier.quantity > 0, false) AS comparable,
           greatest(sums.short, earlier.short) = 1 AS short,
           (sums.quantity - earlier.quantity)::DOUBLE * (earlier.cost::DOUBLE / earlier.quantity::DOUBLE) AS volume
    FROM sums FULL JOIN earlier USING (feed, month, vmp_amp, bnf_chapter)
)
SELECT feed, month::VARCHAR AS year_month, bnf_chapter, sum(cost) AS cost, sum(prior_cost) AS prior_cost,
       count(*) FILTER (comparable) AS comparable_products,
       coalesce(sum(volume) FILTER (comparable), 0) AS volume_effect,
       coalesce(sum(cost - prior_cost - volume) FILTER (comparable AND short), 0) AS shortage_price_effect,
       coalesce(sum(cost - prior_cost - volume) FILTER (comparable AND NOT short), 0) AS other_price_effect,
       coalesce(sum(cost - prior_cost) FILTER (NOT comparable), 0)::DOUBLE AS entry_exit_effect
FROM products
SEMI JOIN (SELECT feed, month FROM sums INTERSECT SELECT feed, month FROM earlier) USING (feed, month)
GROUP BY ALL
