-- The 19 members with area codes as text and indicators as 32-bit integers.
SELECT NULLIF(ccaa, '') AS ccaa,
       NULLIF(cpro, '') AS cpro,
       NULLIF(cmun, '') AS cmun,
       NULLIF(dist, '') AS dist,
       NULLIF(secc, '') AS secc,
       CAST(trim(NULLIF(t1_1, '')) AS INTEGER) AS t1_1,
       CAST(trim(NULLIF(t2_1, '')) AS INTEGER) AS t2_1,
       CAST(trim(NULLIF(t2_2, '')) AS INTEGER) AS t2_2,
       CAST(trim(NULLIF(t3_1, '')) AS INTEGER) AS t3_1,
       CAST(trim(NULLIF(t3_2, '')) AS INTEGER) AS t3_2,
       CAST(trim(NULLIF(t3_3, '')) AS INTEGER) AS t3_3,
       CAST(trim(NULLIF(t4_1, '')) AS INTEGER) AS t4_1,
       CAST(trim(NULLIF(t4_2, '')) AS INTEGER) AS t4_2,
       CAST(trim(NULLIF(t4_3, '')) AS INTEGER) AS t4_3,
       CAST(trim(NULLIF(t5_1, '')) AS INTEGER) AS t5_1,
       CAST(trim(NULLIF(t5_2, '')) AS INTEGER) AS t5_2,
       CAST(trim(NULLIF(t5_3, '')) AS INTEGER) AS t5_3,
       CAST(trim(NULLIF(t5_4, '')) AS INTEGER) AS t5_4,
       CAST(trim(NULLIF(t6_1, '')) AS INTEGER) AS t6_1,
       CAST(trim(NULLIF(t6_2, '')) AS INTEGER) AS t6_2,
       CAST(trim(NULLIF(t6_3, '')) AS INTEGER) AS t6_3,
       CAST(trim(NULLIF(t6_4, '')) AS INTEGER) AS t6_4,
       CAST(trim(NULLIF(t7_1, '')) AS INTEGER) AS t7_1,
       CAST(trim(NULLIF(t7_2, '')) AS INTEGER) AS t7_2,
       CAST(trim(NULLIF(t7_3, '')) AS INTEGER) AS t7_3,
       CAST(trim(NULLIF(t8_1, '')) AS INTEGER) AS t8_1,
       CAST(trim(NULLIF(t9_1, '')) AS INTEGER) AS t9_1,
       CAST(trim(NULLIF(t10_1, '')) AS INTEGER) AS t10_1,
       CAST(trim(NULLIF(t10_2, '')) AS INTEGER) AS t10_2,
       CAST(trim(NULLIF(t10_3, '')) AS INTEGER) AS t10_3,
       CAST(trim(NULLIF(t10_4, '')) AS INTEGER) AS t10_4,
       CAST(trim(NULLIF(t11_1, '')) AS INTEGER) AS t11_1,
       CAST(trim(NULLIF(t12_1, '')) AS INTEGER) AS t12_1,
       CAST(trim(NULLIF(t12_2, '')) AS INTEGER) AS t12_2,
       CAST(trim(NULLIF(t12_3, '')) AS INTEGER) AS t12_3,
       CAST(trim(NULLIF(t12_4, '')) AS INTEGER) AS t12_4,
       CAST(trim(NULLIF(t12_5, '')) AS INTEGER) AS t12_5,
       CAST(trim(NULLIF(t13_1, '')) AS INTEGER) AS t13_1,
       CAST(trim(NULLIF(t13_2, '')) AS INTEGER) AS t13_2,
       CAST(trim(NULLIF(t13_3, '')) AS INTEGER) AS t13_3,
       CAST(trim(NULLIF(t13_4, '')) AS INTEGER) AS t13_4
FROM census_sections
WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
