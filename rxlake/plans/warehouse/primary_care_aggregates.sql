-- Both primary-care aggregates, with the code under which a row is looked up.
SELECT *, @strip(bnf_code) AS presentation
FROM (SELECT 'EPD' AS feed, * FROM ingest_epd UNION ALL SELECT 'PCA', * FROM ingest_pca)
