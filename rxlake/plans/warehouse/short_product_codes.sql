-- Old short codes that are still in use.
SELECT DISTINCT vmp_amp FROM medicine_facts WHERE length(vmp_amp) BETWEEN 1 AND 10
