-- Runs of consecutive releases in which a presentation kept its product.
WITH changes AS (
    SELECT bnf_code, source_file, vmp_amp, vmp_amp_type, rank_by_date,
           lag((rank_by_date - 1, vmp_amp, vmp_amp_type)) OVER (PARTITION BY bnf_code ORDER BY rank_by_date DESC)
               IS DISTINCT FROM (rank_by_date, vmp_amp, vmp_amp_type) AS starts_run
    FROM release_priority_pick JOIN rank_releases USING (source_file)
    WHERE vmp_amp IS NOT NULL
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY bnf_code ORDER BY rank_by_date DESC) AS run FROM changes
)
SELECT bnf_code, arg_max(source_file, rank_by_date) AS first_release,
       arg_min(source_file, rank_by_date) AS last_release, vmp_amp, vmp_amp_type,
       count(*)::INT AS release_count, min(rank_by_date) = 1 AS is_current
FROM runs
GROUP BY bnf_code, run, vmp_amp, vmp_amp_type
