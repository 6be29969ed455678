-- Codes missing before, and filled by, each release.
WITH codes AS (
    SELECT feed AS lookup, source_file
    FROM (SELECT DISTINCT feed, presentation FROM primary_care_aggregates)
    LEFT JOIN resolve_bnf_codes ON bnf_code = presentation
    UNION ALL
    SELECT 'PRODUCTS', source_file
    FROM (SELECT DISTINCT vmp_amp, vmp_amp_type FROM mapped_facts)
    LEFT JOIN resolve_snomed_codes ON snomed_code = vmp_amp
), passes AS (
    SELECT unnest(['EPD', 'PCA', 'PRODUCTS']) AS lookup, source_file,
           unnest([rank_by_date, rank_by_date, rank_by_time]) AS pass_no
    FROM rank_releases
), filled AS (
    SELECT lookup, pass_no AS filled_in, 1 AS code FROM codes LEFT JOIN passes USING (lookup, source_file)
)
SELECT lookup, source_file, pass_no,
       count(code) - count(*) FILTER (filled_in < pass_no) AS missing_before,
       count(*) FILTER (filled_in = pass_no) AS newly_filled,
       count(*) FILTER (filled_in <= pass_no) / greatest(count(code), 1) AS mapped_share
FROM passes LEFT JOIN filled USING (lookup)
GROUP BY lookup, source_file, pass_no
