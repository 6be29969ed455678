-- The size of each feed before and after every cleaning step.
WITH sizes AS (
    SELECT feed,
           (SELECT count(*) FROM mapped_facts WHERE feed = n.feed) AS rows_in,
           (SELECT count(*) FROM medicine_facts WHERE feed = n.feed) AS medicine_rows,
           (SELECT count(*) FROM medicine_facts WHERE feed = n.feed AND length(vmp_amp) < 11) AS short_code_rows,
           (SELECT count(*) FROM medicine_facts JOIN supersession_links ON vmp_prev = vmp_amp
            WHERE feed = n.feed AND length(vmp_amp) < 11) AS remapped_rows,
           (SELECT count(*) FROM generic_facts WHERE feed = n.feed) AS generic_rows,
           (SELECT count(*) FROM generic_facts WHERE feed = n.feed AND generic_shortage = 1) AS flagged_rows,
           (SELECT count(*) FROM clean_facts WHERE feed = n.feed) AS rows_out
    FROM feed_names n
)
SELECT feed, rows_in, rows_in - medicine_rows AS excluded_rows, short_code_rows, remapped_rows,
       medicine_rows - generic_rows AS non_generic_rows, generic_rows, flagged_rows,
       100 * flagged_rows / greatest(generic_rows, 1) AS flagged_pct,
       generic_rows - rows_out AS unclassified_rows, rows_out
FROM sizes
