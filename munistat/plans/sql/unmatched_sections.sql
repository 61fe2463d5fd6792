-- Census rows whose municipality key finds no 2011 boundary, per member and key.
WITH census AS (
    SELECT member, NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
           CAST(trim(NULLIF(t1_1, '')) AS BIGINT) AS t1_1
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
),
keyed AS (
    SELECT member, cpro || lpad(cmun, 3, '0') AS muni_key, t1_1 FROM census
)
SELECT member, muni_key, count(*) AS rows, sum(t1_1) AS total_pop
FROM keyed
WHERE muni_key IS NULL
   OR muni_key NOT IN (SELECT id_ine FROM boundaries WHERE vintage = '20110101' AND id_ine IS NOT NULL)
GROUP BY member, muni_key
