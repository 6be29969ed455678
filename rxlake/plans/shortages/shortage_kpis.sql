-- Headline shortage figures per feed.
SELECT feed, sum(generic_shortage)::BIGINT AS total_shortage_instances,
       100 * avg(generic_shortage) AS shortage_rate_pct,
       count(DISTINCT vmp_amp) FILTER (generic_shortage = 1) AS products_affected,
       coalesce(sum(nic) FILTER (generic_shortage = 1), 0) AS total_cost_impact
FROM clean_facts
GROUP BY feed
