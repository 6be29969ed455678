-- Every old code followed, one link at a time, to the end of its chain.
WITH RECURSIVE walk AS (
    SELECT vmp_prev, vmp_new AS code, [vmp_prev] AS seen FROM supersession_links
    UNION ALL
    SELECT w.vmp_prev, l.vmp_new, list_append(w.seen, w.code)
    FROM walk w JOIN supersession_links l ON l.vmp_prev = w.code
    WHERE NOT list_contains(w.seen, w.code)
), ends AS (
    SELECT * FROM walk WHERE code NOT IN (SELECT vmp_prev FROM supersession_links)
)
SELECT vmp_prev, vmp_new AS next_code, code AS final_code, len(seen)::INT AS hops,
       CASE WHEN code IS NULL THEN 'cycle' ELSE 'resolved' END AS status
FROM supersession_links LEFT JOIN ends USING (vmp_prev)
