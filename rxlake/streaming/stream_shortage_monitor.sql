-- Dispensing per month and care board, and the part of it in shortage.
WITH lines AS (
    SELECT @month(year_month) AS month, coalesce(@strip(icb_code), '') AS board,
           @strip(bnf_presentation_code) AS presentation, @amount(nic) AS amount
    FROM pca_lines
)
SELECT month AS year_month, board AS icb_code, count(*) AS line_count, count(*) - count(vmp_amp) AS unmapped_lines,
       count(short_generic) AS shortage_lines, sum(amount) AS nic,
       coalesce(sum(amount) FILTER (short_generic IS NOT NULL), 0) AS shortage_nic
FROM lines
LEFT JOIN presentations_in_shortage USING (month, presentation)
LEFT JOIN resolve_bnf_codes ON bnf_code = presentation
WHERE month IS NOT NULL
GROUP BY month, board
