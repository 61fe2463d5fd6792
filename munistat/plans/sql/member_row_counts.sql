-- Rows per archive member, flagging the 19 community members.
SELECT member, count(*) AS rows,
       regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv') AS listed
FROM census_sections
GROUP BY member
