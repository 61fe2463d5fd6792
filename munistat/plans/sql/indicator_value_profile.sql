-- NULL, empty and non-integer cells per member and indicator column.
    SELECT member, 't1_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t1_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t1_1 = '') AS empties,
           count(*) FILTER (WHERE t1_1 <> '' AND NOT regexp_full_match(t1_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't2_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t2_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t2_1 = '') AS empties,
           count(*) FILTER (WHERE t2_1 <> '' AND NOT regexp_full_match(t2_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't2_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t2_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t2_2 = '') AS empties,
           count(*) FILTER (WHERE t2_2 <> '' AND NOT regexp_full_match(t2_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't3_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t3_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t3_1 = '') AS empties,
           count(*) FILTER (WHERE t3_1 <> '' AND NOT regexp_full_match(t3_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't3_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t3_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t3_2 = '') AS empties,
           count(*) FILTER (WHERE t3_2 <> '' AND NOT regexp_full_match(t3_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't3_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t3_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t3_3 = '') AS empties,
           count(*) FILTER (WHERE t3_3 <> '' AND NOT regexp_full_match(t3_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't4_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t4_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t4_1 = '') AS empties,
           count(*) FILTER (WHERE t4_1 <> '' AND NOT regexp_full_match(t4_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't4_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t4_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t4_2 = '') AS empties,
           count(*) FILTER (WHERE t4_2 <> '' AND NOT regexp_full_match(t4_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't4_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t4_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t4_3 = '') AS empties,
           count(*) FILTER (WHERE t4_3 <> '' AND NOT regexp_full_match(t4_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't5_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t5_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t5_1 = '') AS empties,
           count(*) FILTER (WHERE t5_1 <> '' AND NOT regexp_full_match(t5_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't5_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t5_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t5_2 = '') AS empties,
           count(*) FILTER (WHERE t5_2 <> '' AND NOT regexp_full_match(t5_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't5_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t5_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t5_3 = '') AS empties,
           count(*) FILTER (WHERE t5_3 <> '' AND NOT regexp_full_match(t5_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't5_4' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t5_4 IS NULL) AS nulls,
           count(*) FILTER (WHERE t5_4 = '') AS empties,
           count(*) FILTER (WHERE t5_4 <> '' AND NOT regexp_full_match(t5_4, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't6_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t6_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t6_1 = '') AS empties,
           count(*) FILTER (WHERE t6_1 <> '' AND NOT regexp_full_match(t6_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't6_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t6_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t6_2 = '') AS empties,
           count(*) FILTER (WHERE t6_2 <> '' AND NOT regexp_full_match(t6_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't6_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t6_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t6_3 = '') AS empties,
           count(*) FILTER (WHERE t6_3 <> '' AND NOT regexp_full_match(t6_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't6_4' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t6_4 IS NULL) AS nulls,
           count(*) FILTER (WHERE t6_4 = '') AS empties,
           count(*) FILTER (WHERE t6_4 <> '' AND NOT regexp_full_match(t6_4, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't7_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t7_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t7_1 = '') AS empties,
           count(*) FILTER (WHERE t7_1 <> '' AND NOT regexp_full_match(t7_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't7_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t7_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t7_2 = '') AS empties,
           count(*) FILTER (WHERE t7_2 <> '' AND NOT regexp_full_match(t7_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't7_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t7_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t7_3 = '') AS empties,
           count(*) FILTER (WHERE t7_3 <> '' AND NOT regexp_full_match(t7_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't8_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t8_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t8_1 = '') AS empties,
           count(*) FILTER (WHERE t8_1 <> '' AND NOT regexp_full_match(t8_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't9_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t9_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t9_1 = '') AS empties,
           count(*) FILTER (WHERE t9_1 <> '' AND NOT regexp_full_match(t9_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't10_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t10_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t10_1 = '') AS empties,
           count(*) FILTER (WHERE t10_1 <> '' AND NOT regexp_full_match(t10_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't10_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t10_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t10_2 = '') AS empties,
           count(*) FILTER (WHERE t10_2 <> '' AND NOT regexp_full_match(t10_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't10_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t10_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t10_3 = '') AS empties,
           count(*) FILTER (WHERE t10_3 <> '' AND NOT regexp_full_match(t10_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't10_4' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t10_4 IS NULL) AS nulls,
           count(*) FILTER (WHERE t10_4 = '') AS empties,
           count(*) FILTER (WHERE t10_4 <> '' AND NOT regexp_full_match(t10_4, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't11_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t11_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t11_1 = '') AS empties,
           count(*) FILTER (WHERE t11_1 <> '' AND NOT regexp_full_match(t11_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't12_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t12_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t12_1 = '') AS empties,
           count(*) FILTER (WHERE t12_1 <> '' AND NOT regexp_full_match(t12_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't12_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t12_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t12_2 = '') AS empties,
           count(*) FILTER (WHERE t12_2 <> '' AND NOT regexp_full_match(t12_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't12_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t12_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t12_3 = '') AS empties,
           count(*) FILTER (WHERE t12_3 <> '' AND NOT regexp_full_match(t12_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't12_4' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t12_4 IS NULL) AS nulls,
           count(*) FILTER (WHERE t12_4 = '') AS empties,
           count(*) FILTER (WHERE t12_4 <> '' AND NOT regexp_full_match(t12_4, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't12_5' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t12_5 IS NULL) AS nulls,
           count(*) FILTER (WHERE t12_5 = '') AS empties,
           count(*) FILTER (WHERE t12_5 <> '' AND NOT regexp_full_match(t12_5, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't13_1' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t13_1 IS NULL) AS nulls,
           count(*) FILTER (WHERE t13_1 = '') AS empties,
           count(*) FILTER (WHERE t13_1 <> '' AND NOT regexp_full_match(t13_1, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't13_2' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t13_2 IS NULL) AS nulls,
           count(*) FILTER (WHERE t13_2 = '') AS empties,
           count(*) FILTER (WHERE t13_2 <> '' AND NOT regexp_full_match(t13_2, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't13_3' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t13_3 IS NULL) AS nulls,
           count(*) FILTER (WHERE t13_3 = '') AS empties,
           count(*) FILTER (WHERE t13_3 <> '' AND NOT regexp_full_match(t13_3, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
    UNION ALL
    SELECT member, 't13_4' AS indicator, count(*) AS cells, count(*) FILTER (WHERE t13_4 IS NULL) AS nulls,
           count(*) FILTER (WHERE t13_4 = '') AS empties,
           count(*) FILTER (WHERE t13_4 <> '' AND NOT regexp_full_match(t13_4, ' *[0-9]+ *')) AS bad
    FROM census_sections GROUP BY member
