-- Errors of three simple forecasts and their blends from February to May 2025.
WITH usable AS (
    SELECT feed, product_code, month_start, cost::DOUBLE AS truth,
           h[2]::DOUBLE AS a, h[13]::DOUBLE AS b, list_sum(h[2:4])::DOUBLE / 3 AS c
    FROM cost_history
    WHERE feed <> 'SCMD' AND NOT is_filled AND len(h) > 13
), weights AS (
    SELECT feed, 1 / nullif(avg(abs(a - truth)), 0) AS wa, 1 / nullif(avg(abs(b - truth)), 0) AS wb,
           1 / nullif(avg(abs(c - truth)), 0) AS wc
    FROM usable
    WHERE month_start BETWEEN DATE '2024-10-01' AND DATE '2025-01-01'
    GROUP BY feed
), errors AS (
    SELECT feed, product_code, truth,
           unnest(['last_month', 'last_year', 'mean_3', 'mean_ensemble', 'weighted_ensemble']) AS model,
           unnest([a, b, c, (a + b + c) / 3, coalesce((wa * a + wb * b + wc * c) / (wa + wb + wc), (a + b + c) / 3)])
               - truth AS miss
    FROM usable LEFT JOIN weights USING (feed)
    WHERE month_start BETWEEN DATE '2025-02-01' AND DATE '2025-05-01'
)
SELECT feed, product_code, model, count(*)::INT AS test_months, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       100 * avg(abs(miss / nullif(truth, 0))) AS mape
FROM errors
GROUP BY feed, product_code, model
