-- Every province ranked by its university share, unknown shares ranked first.
WITH census AS (
    SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
           CAST(trim(NULLIF(t1_1, '')) AS BIGINT) AS t1_1,
           CAST(trim(NULLIF(t12_5, '')) AS BIGINT) AS t12_5
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
),
per_key AS (
    SELECT cpro, cpro || lpad(cmun, 3, '0') AS muni_key, sum(t1_1) AS total_pop, sum(t12_5) AS ed_uni_pop
    FROM census
    GROUP BY 1, 2
),
per_province AS (
    SELECT CAST(k.cpro AS INTEGER) AS prov_id,
           CAST(sum(k.ed_uni_pop) AS DOUBLE) / sum(k.total_pop) AS ratio
    FROM per_key k
    JOIN boundaries b ON b.vintage = '20110101' AND b.id_ine = k.muni_key
    GROUP BY 1
)
SELECT prov_id, 100 * ratio AS university_pct,
       rank() OVER (ORDER BY ratio DESC NULLS FIRST) AS university_pop_rank
FROM per_province
