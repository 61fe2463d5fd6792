-- 2011 boundaries that no census row's municipality key refers to.
WITH keys AS (
    SELECT NULLIF(cpro, '') || lpad(NULLIF(cmun, ''), 3, '0') AS muni_key
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
)
SELECT feature_id, id_ine, rotulo
FROM boundaries b
WHERE vintage = '20110101'
  AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.muni_key = b.id_ine)
