-- The last complete replacement of each old code.
SELECT previous AS vmp_prev, arg_max(successor, row_ord) AS vmp_new
FROM (SELECT row_ord, @filled(vmp_prev) AS previous, @filled(vmp_new) AS successor FROM vmp_supersessions)
WHERE previous IS NOT NULL AND successor IS NOT NULL
GROUP BY previous
