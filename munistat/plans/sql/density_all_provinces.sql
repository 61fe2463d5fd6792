-- People per unit of stored area for every matched 2011 municipality.
WITH census AS (
    SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
           CAST(trim(NULLIF(t1_1, '')) AS BIGINT) AS t1_1
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
),
per_key AS (
    SELECT cpro, cpro || lpad(cmun, 3, '0') AS muni_key, sum(t1_1) AS total_pop
    FROM census
    GROUP BY 1, 2
)
SELECT CAST(k.cpro AS INTEGER) AS prov_id, CAST(b.id_ine AS INTEGER) AS muni_id, b.rotulo AS muni_name,
       k.total_pop, b.st_area_sh, CAST(k.total_pop AS DOUBLE) / b.st_area_sh AS pop_density
FROM per_key k
JOIN boundaries b ON b.vintage = '20110101' AND b.id_ine = k.muni_key
