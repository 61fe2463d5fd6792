-- Municipality codes held by more than one boundary row of a vintage.
SELECT vintage, id_ine, count(*) AS n
FROM boundaries
WHERE id_ine IS NOT NULL
GROUP BY vintage, id_ine
HAVING count(*) > 1
