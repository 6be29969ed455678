-- Lines per file whose measures are negative or contradict each other.
WITH lines AS (
    SELECT 'EPD' AS feed, source_file, @amount(quantity) AS each_item, @amount(total_quantity) AS in_total,
           least(@amount(items), @amount(nic), @amount(actual_cost)) AS least_other
    FROM epd_lines
    UNION ALL SELECT 'PCA', source_file, 0, @amount(total_quantity), least(@amount(items), @amount(nic)) FROM pca_lines
    UNION ALL
    SELECT 'SCMD', source_file, 0, @amount(total_quanity_in_vmp_unit), @amount(indicative_cost) FROM scmd_lines
)
SELECT feed, source_file, count(*) AS line_count,
       count(*) FILTER (least(each_item, in_total, least_other) < 0) AS negative_lines,
       count(*) FILTER (in_total < each_item) AS total_lt_quantity_count,
       100 * total_lt_quantity_count / line_count AS total_lt_quantity_pct
FROM lines
GROUP BY feed, source_file
