-- Quartiles, fences and outliers of each measure.
WITH numbers AS (
    SELECT feed, column_name AS measure, @number(value)::DECIMAL(34, 9) AS x FROM feed_cells WHERE is_measure
), fenced AS (
    SELECT feed, measure, quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]) AS q,
           q[2] - 1.5 * (q[4] - q[2]) AS low, q[4] + 1.5 * (q[4] - q[2]) AS high
    FROM numbers
    GROUP BY feed, measure
)
SELECT feed, measure, count(x) AS value_count, q[1]::DOUBLE AS min_value, q[2]::DOUBLE AS p25, q[3]::DOUBLE AS median,
       q[4]::DOUBLE AS p75, q[5]::DOUBLE AS max_value, low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound,
       count(*) FILTER (x < low OR x > high) AS outlier_count,
       100 * outlier_count / greatest(value_count, 1) AS outlier_pct
FROM numbers JOIN fenced USING (feed, measure)
GROUP BY feed, measure, q, low, high
