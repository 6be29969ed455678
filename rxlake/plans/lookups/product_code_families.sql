-- Every linked code, described by all the codes that it can reach.
WITH RECURSIVE links AS (
    SELECT 'B' || @code(bnf_code) AS a, 'S' || @code(snomed_code) AS b FROM code_crosswalk
    UNION SELECT 'S' || @code(vmp_prev), 'S' || @code(vmp_new) FROM vmp_supersessions
), edges AS (
    SELECT unnest([a, b]) AS origin, unnest([b, a]) AS neighbour FROM links WHERE a IS NOT NULL AND b IS NOT NULL
), reach AS (
    SELECT origin AS node, origin AS member FROM edges
    UNION SELECT node, neighbour FROM reach JOIN edges ON origin = member
)
SELECT CASE node[1] WHEN 'B' THEN 'BNF' ELSE 'SNOMED' END AS code_system, node[2:] AS code,
       min(member[2:]) FILTER (member[1] = 'S') AS family_id,
       count(*) FILTER (member[1] = 'B') AS bnf_codes, count(*) FILTER (member[1] = 'S') AS snomed_codes
FROM reach
GROUP BY node
