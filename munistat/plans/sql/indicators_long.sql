-- Municipal indicator totals in long form with each indicator's description.
WITH census AS (
    SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
           CAST(trim(NULLIF(t1_1, '')) AS BIGINT) AS t1_1,
           CAST(trim(NULLIF(t2_1, '')) AS BIGINT) AS t2_1,
           CAST(trim(NULLIF(t2_2, '')) AS BIGINT) AS t2_2,
           CAST(trim(NULLIF(t3_1, '')) AS BIGINT) AS t3_1,
           CAST(trim(NULLIF(t3_2, '')) AS BIGINT) AS t3_2,
           CAST(trim(NULLIF(t3_3, '')) AS BIGINT) AS t3_3,
           CAST(trim(NULLIF(t4_1, '')) AS BIGINT) AS t4_1,
           CAST(trim(NULLIF(t4_2, '')) AS BIGINT) AS t4_2,
           CAST(trim(NULLIF(t4_3, '')) AS BIGINT) AS t4_3,
           CAST(trim(NULLIF(t5_1, '')) AS BIGINT) AS t5_1,
           CAST(trim(NULLIF(t5_2, '')) AS BIGINT) AS t5_2,
           CAST(trim(NULLIF(t5_3, '')) AS BIGINT) AS t5_3,
           CAST(trim(NULLIF(t5_4, '')) AS BIGINT) AS t5_4,
           CAST(trim(NULLIF(t6_1, '')) AS BIGINT) AS t6_1,
           CAST(trim(NULLIF(t6_2, '')) AS BIGINT) AS t6_2,
           CAST(trim(NULLIF(t6_3, '')) AS BIGINT) AS t6_3,
           CAST(trim(NULLIF(t6_4, '')) AS BIGINT) AS t6_4,
           CAST(trim(NULLIF(t7_1, '')) AS BIGINT) AS t7_1,
           CAST(trim(NULLIF(t7_2, '')) AS BIGINT) AS t7_2,
           CAST(trim(NULLIF(t7_3, '')) AS BIGINT) AS t7_3,
           CAST(trim(NULLIF(t8_1, '')) AS BIGINT) AS t8_1,
           CAST(trim(NULLIF(t9_1, '')) AS BIGINT) AS t9_1,
           CAST(trim(NULLIF(t10_1, '')) AS BIGINT) AS t10_1,
           CAST(trim(NULLIF(t10_2, '')) AS BIGINT) AS t10_2,
           CAST(trim(NULLIF(t10_3, '')) AS BIGINT) AS t10_3,
           CAST(trim(NULLIF(t10_4, '')) AS BIGINT) AS t10_4,
           CAST(trim(NULLIF(t11_1, '')) AS BIGINT) AS t11_1,
           CAST(trim(NULLIF(t12_1, '')) AS BIGINT) AS t12_1,
           CAST(trim(NULLIF(t12_2, '')) AS BIGINT) AS t12_2,
           CAST(trim(NULLIF(t12_3, '')) AS BIGINT) AS t12_3,
           CAST(trim(NULLIF(t12_4, '')) AS BIGINT) AS t12_4,
           CAST(trim(NULLIF(t12_5, '')) AS BIGINT) AS t12_5,
           CAST(trim(NULLIF(t13_1, '')) AS BIGINT) AS t13_1,
           CAST(trim(NULLIF(t13_2, '')) AS BIGINT) AS t13_2,
           CAST(trim(NULLIF(t13_3, '')) AS BIGINT) AS t13_3,
           CAST(trim(NULLIF(t13_4, '')) AS BIGINT) AS t13_4
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
),
per_key AS (
    SELECT cpro, cpro || lpad(cmun, 3, '0') AS muni_key, sum(t1_1) AS t1_1, sum(t2_1) AS t2_1, sum(t2_2) AS t2_2, sum(t3_1) AS t3_1, sum(t3_2) AS t3_2, sum(t3_3) AS t3_3, sum(t4_1) AS t4_1, sum(t4_2) AS t4_2, sum(t4_3) AS t4_3, sum(t5_1) AS t5_1, sum(t5_2) AS t5_2, sum(t5_3) AS t5_3, sum(t5_4) AS t5_4, sum(t6_1) AS t6_1, sum(t6_2) AS t6_2, sum(t6_3) AS t6_3, sum(t6_4) AS t6_4, sum(t7_1) AS t7_1, sum(t7_2) AS t7_2, sum(t7_3) AS t7_3, sum(t8_1) AS t8_1, sum(t9_1) AS t9_1, sum(t10_1) AS t10_1, sum(t10_2) AS t10_2, sum(t10_3) AS t10_3, sum(t10_4) AS t10_4, sum(t11_1) AS t11_1, sum(t12_1) AS t12_1, sum(t12_2) AS t12_2, sum(t12_3) AS t12_3, sum(t12_4) AS t12_4, sum(t12_5) AS t12_5, sum(t13_1) AS t13_1, sum(t13_2) AS t13_2, sum(t13_3) AS t13_3, sum(t13_4) AS t13_4
    FROM census
    GROUP BY 1, 2
),
wide AS (
    SELECT CAST(b.id_ine AS INTEGER) AS muni_id, k.t1_1, k.t2_1, k.t2_2, k.t3_1, k.t3_2, k.t3_3, k.t4_1, k.t4_2, k.t4_3, k.t5_1, k.t5_2, k.t5_3, k.t5_4, k.t6_1, k.t6_2, k.t6_3, k.t6_4, k.t7_1, k.t7_2, k.t7_3, k.t8_1, k.t9_1, k.t10_1, k.t10_2, k.t10_3, k.t10_4, k.t11_1, k.t12_1, k.t12_2, k.t12_3, k.t12_4, k.t12_5, k.t13_1, k.t13_2, k.t13_3, k.t13_4
    FROM per_key k
    JOIN boundaries b ON b.vintage = '20110101' AND b.id_ine = k.muni_key
),
long AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR indicator IN (t1_1, t2_1, t2_2, t3_1, t3_2, t3_3, t4_1, t4_2, t4_3, t5_1, t5_2, t5_3, t5_4, t6_1, t6_2, t6_3, t6_4, t7_1, t7_2, t7_3, t8_1, t9_1, t10_1, t10_2, t10_3, t10_4, t11_1, t12_1, t12_2, t12_3, t12_4, t12_5, t13_1, t13_2, t13_3, t13_4))
)
SELECT l.muni_id, l.indicator, l.value, regexp_replace(c.description, '^\s+|\s+$', '', 'g') AS description
FROM long l
LEFT JOIN indicator_codes c ON lower(c.code) = l.indicator
