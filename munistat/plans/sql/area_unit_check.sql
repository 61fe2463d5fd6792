-- Stored area attribute against 10000 times the planar area, every boundary feature.
WITH parts AS (
    SELECT feature_id, unnest(geom) AS part, generate_subscripts(geom, 1) AS p
    FROM boundaries
),
rings AS (
    SELECT feature_id, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r
    FROM parts
),
points AS (
    SELECT feature_id, p, r, unnest(ring) AS pt, generate_subscripts(ring, 1) AS i
    FROM rings
),
edges AS (
    SELECT feature_id, p, r,
           (pt.x - first_value(pt.x) OVER w) * (lead(pt.y) OVER w - first_value(pt.y) OVER w)
           - (lead(pt.x) OVER w - first_value(pt.x) OVER w) * (pt.y - first_value(pt.y) OVER w) AS cross_term
    FROM points
    WINDOW w AS (PARTITION BY feature_id, p, r ORDER BY i)
),
ring_area AS (
    SELECT feature_id, p, r, abs(coalesce(sum(cross_term), 0)) / 2 AS a
    FROM edges
    GROUP BY feature_id, p, r
),
part_area AS (
    SELECT feature_id, p, sum(CASE WHEN r = 1 THEN a ELSE -a END) AS a
    FROM ring_area
    GROUP BY feature_id, p
),
shape_area AS (
    SELECT feature_id, sum(a) AS area
    FROM part_area
    GROUP BY feature_id
),
sized AS (
    SELECT b.feature_id, b.vintage, b.id_ine, b.st_area_sh,
           CASE WHEN b.geom IS NOT NULL THEN 10000 * coalesce(s.area, 0) END AS sq_m
    FROM boundaries b
    LEFT JOIN shape_area s USING (feature_id)
)
SELECT feature_id, vintage, id_ine, st_area_sh, sq_m,
       CASE WHEN sq_m <> 0 THEN st_area_sh / sq_m END AS ratio
FROM sized
