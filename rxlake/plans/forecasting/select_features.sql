-- The 25 features per feed that correlate most with next month's cost before February 2025.
WITH features AS (
    SELECT feed, product_code, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           COLUMNS('^(value_|trend_|momentum_|acceleration$|quarter$|quarter_cos$)')::DOUBLE
    FROM lag_features
    JOIN rolling_features USING (feed, product_code, month_start)
    JOIN trend_calendar_features USING (feed, product_code, month_start)
), scores AS (
    SELECT feed, feature, count(*) AS pair_count, corr(x, cost) AS correlation
    FROM features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (feed, product_code, month_start))))
    JOIN cost_history USING (feed, product_code, month_start)
    WHERE feed <> 'SCMD' AND NOT is_filled AND len(h) > 13 AND month_start < DATE '2025-02-01'
    GROUP BY feed, feature
    HAVING min(x) < max(x) AND min(cost) < max(cost)
)
SELECT *, row_number() OVER (PARTITION BY feed ORDER BY round(abs(correlation), 9) DESC, feature)::INT AS feature_rank
FROM scores
QUALIFY feature_rank <= 25
