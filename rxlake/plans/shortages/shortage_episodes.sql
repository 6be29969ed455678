-- Runs of consecutive months with a price concession.
WITH parsed AS (
    SELECT @filled(vmp) AS vmp, @month(year_month) AS month, @number(price_concession) AS price FROM price_concessions
), listed AS (
    SELECT vmp, month, max(price) AS price,
           date_diff('month', lag(@first_day(month)) OVER (PARTITION BY vmp ORDER BY month), @first_day(month)) - 1
               AS gap
    FROM parsed
    WHERE vmp IS NOT NULL AND month IS NOT NULL
    GROUP BY vmp, month
), numbered AS (
    SELECT *, sum((gap IS DISTINCT FROM 0)::INT) OVER (PARTITION BY vmp ORDER BY month)::INT AS episode_no FROM listed
)
SELECT vmp, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS month_count, episode_no,
       nullif(max(gap), 0)::INT AS months_since_previous, max(price) AS peak_price,
       max(month) = (SELECT max(month) FROM listed) AS is_ongoing
FROM numbered
GROUP BY vmp, episode_no
