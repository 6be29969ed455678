-- The figures of the quality report, for datasets that have rows.
WITH cells AS (
    SELECT feed AS dataset, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_facts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
    UNION ALL
    SELECT 'MAP', * FROM build_product_dimension UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), numbers AS (
    SELECT dataset, column_name, try_cast(value AS DECIMAL(34, 9)) AS x
    FROM cells
    WHERE column_name IN ('quantity', 'items', 'total_quantity', 'nic', 'actual_cost')
), fenced AS (
    SELECT dataset, column_name, quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]) AS q,
           q[2] - 1.5 * (q[4] - q[2]) AS low, q[4] + 1.5 * (q[4] - q[2]) AS high
    FROM numbers
    GROUP BY dataset, column_name
), figures AS (
    SELECT dataset, column_name, ['missing_count', 'cardinality'] AS metrics,
           [count(*) - count(@filled(value)), count(DISTINCT value) FILTER (@filled(value) IS NOT NULL)]::DOUBLE[]
               AS results
    FROM cells GROUP BY 1, 2
    UNION ALL
    SELECT dataset, column_name, ['parsed_ok_pct'],
           [coalesce(100 * count(@month(value)) / nullif(count(@filled(value)), 0), 100)]
    FROM cells WHERE column_name = 'year_month' GROUP BY 1, 2
    UNION ALL
    SELECT dataset, column_name, ['unknown_count'], [count(*) FILTER (value NOT IN ('VMP', 'AMP', '0', '1'))]
    FROM cells WHERE column_name IN ('vmp_amp_type', 'generic_shortage') GROUP BY 1, 2
    UNION ALL
    SELECT dataset, column_name, ['min_value', 'p25', 'median', 'p75', 'max_value', 'lower_bound', 'upper_bound'],
           q::DOUBLE[] || [low, high]::DOUBLE[]
    FROM fenced
    UNION ALL
    SELECT dataset, column_name, ['neg_count', 'zero_count', 'outlier_count'],
           [count(*) FILTER (x < 0), count(*) FILTER (x = 0), count(*) FILTER (x < low OR x > high)]
    FROM numbers JOIN fenced USING (dataset, column_name) GROUP BY 1, 2
    UNION ALL
    SELECT feed, '*', ['rows', 'cols', 'duplicate_rows', 'duplicate_keys', 'total_lt_quantity_count'],
           [count(*), 13, count(*) - count(DISTINCT f),
            count(*)
                - count(DISTINCT (year_month, region_name, region_code, icb_name, icb_code, vmp_amp, vmp_amp_type)),
            count(*) FILTER (total_quantity < quantity)]
    FROM clean_facts f GROUP BY feed
    UNION ALL
    SELECT 'MAP', '*', ['rows', 'cols', 'duplicate_rows', 'duplicate_keys'],
           [count(*), 17, count(*) - count(DISTINCT d), count(*) - count(DISTINCT (vmp_amp, vmp_amp_type))]
    FROM build_product_dimension d
    UNION ALL
    SELECT feed, '*', ['unmatched_codes', 'consistency_pct'], [unmatched_codes, consistency_pct] FROM orphan_codes
)
SELECT dataset, column_name, unnest(metrics) AS metric, unnest(results) AS metric_value FROM figures
