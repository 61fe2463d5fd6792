-- The raw census table with every empty text field as NULL.
SELECT NULLIF(member, '') AS member,
       NULLIF(ccaa, '') AS ccaa,
       NULLIF(cpro, '') AS cpro,
       NULLIF(cmun, '') AS cmun,
       NULLIF(dist, '') AS dist,
       NULLIF(secc, '') AS secc,
       NULLIF(t1_1, '') AS t1_1,
       NULLIF(t2_1, '') AS t2_1,
       NULLIF(t2_2, '') AS t2_2,
       NULLIF(t3_1, '') AS t3_1,
       NULLIF(t3_2, '') AS t3_2,
       NULLIF(t3_3, '') AS t3_3,
       NULLIF(t4_1, '') AS t4_1,
       NULLIF(t4_2, '') AS t4_2,
       NULLIF(t4_3, '') AS t4_3,
       NULLIF(t5_1, '') AS t5_1,
       NULLIF(t5_2, '') AS t5_2,
       NULLIF(t5_3, '') AS t5_3,
       NULLIF(t5_4, '') AS t5_4,
       NULLIF(t6_1, '') AS t6_1,
       NULLIF(t6_2, '') AS t6_2,
       NULLIF(t6_3, '') AS t6_3,
       NULLIF(t6_4, '') AS t6_4,
       NULLIF(t7_1, '') AS t7_1,
       NULLIF(t7_2, '') AS t7_2,
       NULLIF(t7_3, '') AS t7_3,
       NULLIF(t8_1, '') AS t8_1,
       NULLIF(t9_1, '') AS t9_1,
       NULLIF(t10_1, '') AS t10_1,
       NULLIF(t10_2, '') AS t10_2,
       NULLIF(t10_3, '') AS t10_3,
       NULLIF(t10_4, '') AS t10_4,
       NULLIF(t11_1, '') AS t11_1,
       NULLIF(t12_1, '') AS t12_1,
       NULLIF(t12_2, '') AS t12_2,
       NULLIF(t12_3, '') AS t12_3,
       NULLIF(t12_4, '') AS t12_4,
       NULLIF(t12_5, '') AS t12_5,
       NULLIF(t13_1, '') AS t13_1,
       NULLIF(t13_2, '') AS t13_2,
       NULLIF(t13_3, '') AS t13_3,
       NULLIF(t13_4, '') AS t13_4,
       NULLIF(notas, '') AS notas
FROM census_sections
