-- Each care board's name and region in its earliest prescribing facts.
SELECT icb_code, region_name, region_code, icb_name
FROM map_primary_care
WHERE feed = 'EPD'
QUALIFY row_number() OVER (PARTITION BY icb_code ORDER BY year_month, region_name, region_code, icb_name) = 1
