-- The months in which a presentation's generic had a price concession.
SELECT year_month AS month, bnf_code AS presentation, s.vmp_amp AS short_generic
FROM (SELECT bnf_code, @strip(vmp_amp) AS generic FROM resolve_bnf_codes WHERE vmp_amp_type = 'VMP')
LEFT JOIN supersession_links ON vmp_prev = generic AND length(vmp_prev) < 11
JOIN shortage_months s ON s.vmp_amp = coalesce(vmp_new, generic)
