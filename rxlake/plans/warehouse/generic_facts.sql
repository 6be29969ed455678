-- The generic medicines under their current codes, flagged for shortage.
WITH replaced AS (
    SELECT f.* REPLACE (coalesce(vmp_new, vmp_amp) AS vmp_amp)
    FROM medicine_facts f LEFT JOIN supersession_links ON vmp_prev = vmp_amp AND length(vmp_prev) < 11
    WHERE vmp_amp_type = 'VMP'
)
SELECT f.*, (s.vmp_amp IS NOT NULL)::INT AS generic_shortage
FROM replaced f LEFT JOIN shortage_months s ON s.year_month = f.year_month AND s.vmp_amp = f.vmp_amp
