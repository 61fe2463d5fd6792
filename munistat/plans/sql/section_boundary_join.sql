-- Each census section of the 19 members paired with its 2011 boundary.
WITH census AS (
    SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun, NULLIF(dist, '') AS dist, NULLIF(secc, '') AS secc,
           NULLIF(t1_1, '') AS t1_1, NULLIF(t12_5, '') AS t12_5
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
)
SELECT c.cpro, c.cmun, c.dist, c.secc, c.t1_1, c.t12_5, b.id_ine, b.rotulo, b.st_area_sh
FROM census c
JOIN boundaries b ON b.vintage = '20110101' AND b.id_ine = c.cpro || lpad(c.cmun, 3, '0')
