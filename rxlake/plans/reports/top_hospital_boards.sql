-- The ten care boards with the highest hospital quantity, and cost, from March to May 2025.
WITH amounts AS (
    SELECT unnest(['total_quantity', 'actual_cost']) AS measure, icb_name, unnest([total_quantity, actual_cost]) AS part
    FROM clean_facts
    WHERE feed = 'SCMD' AND year_month IN ('202503', '202504', '202505') AND icb_name <> ''
)
SELECT *, row_number() OVER (PARTITION BY measure ORDER BY amount DESC, icb_name)::INT AS board_rank
FROM (SELECT measure, icb_name, sum(part) AS amount FROM amounts GROUP BY ALL)
QUALIFY board_rank <= 10
