-- Rows and costs of each feed at each stage.
WITH staged AS (
    SELECT 'EPD' AS feed, 'raw' AS stage, @amount(nic) AS nic, @amount(actual_cost) AS actual_cost FROM epd_lines
    UNION ALL SELECT 'PCA', 'raw', @amount(nic), 0 FROM pca_lines
    UNION ALL SELECT 'SCMD', 'raw', 0, @amount(indicative_cost) FROM scmd_lines
    UNION ALL SELECT feed, 'ingested', nic, actual_cost FROM primary_care_aggregates
    UNION ALL SELECT 'SCMD', 'ingested', nic, actual_cost FROM ingest_scmd
    UNION ALL SELECT feed, 'quarantined', nic, actual_cost FROM unmapped_records
    UNION ALL SELECT feed, 'mapped', nic, actual_cost FROM mapped_facts
    UNION ALL SELECT feed, 'clean', nic, actual_cost FROM clean_facts
)
SELECT feed, stage, count(nic) AS row_count, coalesce(sum(nic), 0) AS nic, coalesce(sum(actual_cost), 0) AS actual_cost
FROM (SELECT feed, unnest(['raw', 'ingested', 'quarantined', 'mapped', 'clean']) AS stage FROM feed_names)
LEFT JOIN staged USING (feed, stage)
GROUP BY feed, stage
