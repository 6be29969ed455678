-- Dispensed products ranked by their rows in shortage.
SELECT *, row_number() OVER (ORDER BY shortage_count DESC, vmp_amp) AS shortage_rank, shortage_rank <= 20 AS in_top_20
FROM (
    SELECT vmp_amp, sum(generic_shortage)::BIGINT AS shortage_count,
           (round_even(100 * shortage_count / count(*), 0) / 100)::DECIMAL(3, 2) AS shortage_rate,
           (CASE WHEN abs(sum(nic)) % 0.02 = 0.005 THEN sum(nic) - sum(nic) % 0.02
                 ELSE sum(nic) END)::DECIMAL(38, 2) AS total_nic
    FROM clean_facts
    WHERE feed = 'PCA'
    GROUP BY vmp_amp
)
WHERE shortage_count > 0
