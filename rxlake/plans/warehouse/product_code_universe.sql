-- Every product in the facts, the feeds that use it, and its presentation if it has one.
SELECT vmp_amp, vmp_amp_type, string_agg(DISTINCT feed, '|' ORDER BY feed) AS feeds, bnf_code
FROM mapped_facts LEFT JOIN resolve_snomed_codes ON snomed_code = vmp_amp
GROUP BY vmp_amp, vmp_amp_type, bnf_code
