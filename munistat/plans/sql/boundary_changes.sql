-- Changes of each municipality code between its consecutive boundary rows across vintages.
WITH rows AS (
    SELECT feature_id, vintage, id_ine, rotulo, st_area_sh, geom,
           lag(vintage) OVER w AS prev_vintage,
           lead(vintage) OVER w AS next_vintage,
           lag(rotulo) OVER w AS prev_name,
           lag(geom) OVER w AS prev_geom,
           lag(st_area_sh) OVER w AS prev_area
    FROM boundaries
    WHERE id_ine IS NOT NULL
    WINDOW w AS (PARTITION BY id_ine ORDER BY vintage, feature_id)
),
flagged AS (
    SELECT id_ine, vintage, feature_id, prev_vintage, prev_name, rotulo AS name,
           prev_vintage IS NOT NULL AND rotulo IS DISTINCT FROM prev_name AS renamed,
           prev_vintage IS NOT NULL AND geom IS DISTINCT FROM prev_geom AS reshaped,
           prev_vintage IS NOT NULL AND st_area_sh IS DISTINCT FROM prev_area AS area_changed,
           prev_vintage IS NULL AND vintage > (SELECT min(vintage) FROM boundaries) AS appears,
           next_vintage IS NULL AND vintage < (SELECT max(vintage) FROM boundaries) AS ends,
           prev_vintage = vintage AS repeated
    FROM rows
)
SELECT *
FROM flagged
WHERE renamed OR reshaped OR area_changed OR appears OR ends OR coalesce(repeated, false)
