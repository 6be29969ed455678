-- The months and generics with a price concession.
SELECT DISTINCT *
FROM (SELECT @strip(year_month) AS year_month, @strip(vmp) AS vmp_amp FROM price_concessions)
WHERE year_month <> '' AND vmp_amp <> ''
