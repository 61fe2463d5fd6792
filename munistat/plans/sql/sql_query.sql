-- Rows and population per province code as stored in the loaded census table.
SELECT NULLIF(cpro, '') AS cpro, count(*) AS cnt, sum(CAST(trim(NULLIF(t1_1, '')) AS INTEGER)) AS total_pop
FROM census_sections
WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
GROUP BY 1
