-- Every province ranked by its share of persons aged 65 or more among matched census sections.
WITH census AS (
    SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
           CAST(trim(NULLIF(t3_3, '')) AS BIGINT) AS t3_3,
           CAST(trim(NULLIF(t1_1, '')) AS BIGINT) AS t1_1
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
),
per_key AS (
    SELECT cpro, cpro || lpad(cmun, 3, '0') AS muni_key, sum(t3_3) AS part, sum(t1_1) AS whole
    FROM census
    GROUP BY 1, 2
),
per_province AS (
    SELECT CAST(k.cpro AS INTEGER) AS prov_id, sum(k.part) AS part, sum(k.whole) AS whole
    FROM per_key k
    JOIN boundaries b ON b.vintage = '20110101' AND b.id_ine = k.muni_key
    GROUP BY 1
)
SELECT prov_id, part, whole, 100 * (CAST(part AS DOUBLE) / whole) AS share_pct,
       rank() OVER (ORDER BY CAST(part AS DOUBLE) / whole DESC NULLS FIRST) AS share_rank
FROM per_province
