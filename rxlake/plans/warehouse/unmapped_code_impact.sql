-- Product codes without a presentation, and the fact rows that carry them.
SELECT *,
       round_even(1000 * missing_codes / greatest(sum(missing_codes) OVER (), 1), 0) / 10 AS missing_share_pct,
       100 * affected_rows / greatest(fact_rows, 1) AS affected_pct
FROM (
    SELECT feed, count(known) AS fact_rows, count(*) FILTER (NOT known) AS affected_rows,
           count(DISTINCT vmp_amp) FILTER (NOT known) AS missing_codes
    FROM feed_names LEFT JOIN mapped_facts USING (feed)
    GROUP BY feed
)
