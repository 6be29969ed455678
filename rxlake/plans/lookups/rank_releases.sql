-- Crosswalk releases, newest first in three orders.
SELECT *,
       row_number() OVER (ORDER BY release_date DESC NULLS LAST, source_file DESC)::INT AS rank_by_date,
       row_number() OVER (ORDER BY modified_at DESC, source_file DESC)::INT AS rank_by_time,
       row_number() OVER (ORDER BY source_file DESC)::INT AS rank_by_name
FROM (
    SELECT source_file, nullif(regexp_extract(source_file, '20[0-9]{6}'), '') AS release_date,
           max(file_modified_at) AS modified_at, count(*) AS row_count
    FROM code_crosswalk
    GROUP BY source_file
)
