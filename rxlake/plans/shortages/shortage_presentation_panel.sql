-- The ten most flagged prescribed presentations over the latest 29 months.
WITH prescribed AS (
    SELECT * FROM described_facts WHERE feed = 'EPD'
), chosen AS (
    SELECT bnf_presentation, row_number() OVER (ORDER BY count(*) DESC, bnf_presentation)::INT AS shortage_rank
    FROM prescribed
    WHERE generic_shortage = 1 AND bnf_presentation <> ''
    GROUP BY bnf_presentation
), latest AS (
    SELECT DISTINCT year_month FROM prescribed WHERE @month(year_month) IS NOT NULL ORDER BY 1 DESC LIMIT 29
), grid AS (
    SELECT *, unnest((SELECT list(year_month) FROM latest)) AS year_month FROM chosen WHERE shortage_rank <= 10
)
SELECT bnf_presentation, @first_day(year_month) AS month_start, shortage_rank,
       coalesce(sum(actual_cost), 0) AS actual_cost, coalesce(max(generic_shortage), 0) AS generic_shortage
FROM grid LEFT JOIN prescribed USING (bnf_presentation, year_month)
GROUP BY 1, 2, 3
