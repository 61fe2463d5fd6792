-- Census lines of the 19 members that occur more than once, all columns equal.
SELECT member, cpro, cmun, dist, secc, count(*) AS copies
FROM census_sections
WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
GROUP BY member, ccaa, cpro, cmun, dist, secc, t1_1, t2_1, t2_2, t3_1, t3_2, t3_3, t4_1, t4_2, t4_3, t5_1, t5_2, t5_3, t5_4, t6_1, t6_2, t6_3, t6_4, t7_1, t7_2, t7_3, t8_1, t9_1, t10_1, t10_2, t10_3, t10_4, t11_1, t12_1, t12_2, t12_3, t12_4, t12_5, t13_1, t13_2, t13_3, t13_4, notas
HAVING count(*) > 1
