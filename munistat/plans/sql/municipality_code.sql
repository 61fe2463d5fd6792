-- The five-character municipality key of every census row of the 19 members.
SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
       NULLIF(cpro, '') || lpad(NULLIF(cmun, ''), 3, '0') AS muni_key
FROM census_sections
WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
