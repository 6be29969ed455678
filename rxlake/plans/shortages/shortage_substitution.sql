-- Monthly prescribed items of a product and of its substance's other generics, before and during each episode.
WITH prescribed AS (
    SELECT vmp_amp, bnf_chemical_substance_code, @first_day(year_month) AS month_start, sum(items) AS items
    FROM described_facts
    WHERE feed = 'EPD' AND @month(year_month) IS NOT NULL AND bnf_chemical_substance_code <> ''
    GROUP BY ALL
), delivered AS (
    SELECT DISTINCT year_month FROM clean_facts WHERE feed = 'EPD' AND @month(year_month) IS NOT NULL
), lengths AS (
    SELECT vmp, start_month,
           nullif(count(*) FILTER (date_diff('month', @first_day(year_month), @first_day(start_month)) IN (1, 2, 3)), 0)
               AS months_before,
           nullif(count(*) FILTER (year_month BETWEEN start_month AND end_month), 0) AS months_during
    FROM shortage_episodes, delivered
    GROUP BY ALL
), around AS (
    SELECT *, vmp_amp = vmp AS own, date_diff('month', @first_day(start_month), month_start) AS place
    FROM shortage_episodes
    JOIN lengths USING (vmp, start_month)
    JOIN (SELECT DISTINCT vmp_amp AS vmp, bnf_chemical_substance_code FROM prescribed) USING (vmp)
    JOIN prescribed USING (bnf_chemical_substance_code)
    WHERE place >= -3 AND place < month_count
)
SELECT vmp, start_month, end_month, bnf_chemical_substance_code,
       coalesce(sum(items) FILTER (own AND place < 0), 0)::DOUBLE / months_before AS own_items_before,
       coalesce(sum(items) FILTER (own AND place >= 0), 0)::DOUBLE / months_during AS own_items_during,
       coalesce(sum(items) FILTER (NOT own AND place < 0), 0)::DOUBLE / months_before AS other_items_before,
       coalesce(sum(items) FILTER (NOT own AND place >= 0), 0)::DOUBLE / months_during AS other_items_during,
       other_items_during / nullif(own_items_during + other_items_during, 0)
           - other_items_before / nullif(own_items_before + other_items_before, 0) AS share_shift
FROM around
GROUP BY vmp, start_month, end_month, bnf_chemical_substance_code, months_before, months_during
