-- Rows of the loaded census table.
SELECT count(*) AS cnt
FROM census_sections
WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
