-- Fact rows by product level and feed.
SELECT vmp_amp_type, count(*) FILTER (feed = 'EPD') AS epd_rows, count(*) FILTER (feed = 'PCA') AS pca_rows,
       count(*) FILTER (feed = 'SCMD') AS scmd_rows
FROM medicine_facts
GROUP BY vmp_amp_type
