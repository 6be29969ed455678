-- The hospital lines of each file by outcome.
WITH judged AS (
    SELECT source_file, @month(year_month) AS month,
           @number(total_quanity_in_vmp_unit) AS quantity, @number(indicative_cost) AS amount,
           CASE WHEN month IS NULL THEN 'month'
                WHEN @filled(ods_code) IS NULL OR @filled(vmp_snomed_code) IS NULL THEN 'key'
                WHEN quantity IS NULL OR amount IS NULL THEN 'measure'
                ELSE 'none' END AS fault
    FROM scmd_lines
)
SELECT source_file, count(*) AS line_count, count(*) FILTER (fault = 'month') AS bad_month_lines,
       count(*) FILTER (fault = 'key') AS blank_key_lines, count(*) FILTER (fault = 'measure') AS bad_measure_lines,
       count(*) FILTER (fault = 'none') AS accepted_lines,
       count(*) FILTER (fault = 'none' AND (quantity < 0 OR amount < 0)) AS negative_lines,
       count(*) FILTER (fault = 'none' AND month < regexp_extract(source_file, '[0-9]{4}(0[1-9]|1[0-2])')) AS late_lines
FROM judged
GROUP BY source_file
