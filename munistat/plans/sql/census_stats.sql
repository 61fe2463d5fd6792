-- The municipal statistics table: matched census totals with stored and planar area.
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
census AS (
    SELECT NULLIF(cpro, '') AS cpro, NULLIF(cmun, '') AS cmun,
           CAST(trim(NULLIF(t1_1, '')) AS BIGINT) AS t1_1,
           CAST(trim(NULLIF(t12_5, '')) AS BIGINT) AS t12_5
    FROM census_sections
    WHERE regexp_full_match(member, 'C2011_ccaa(0[1-9]|1[0-9])_Indicadores\.csv')
),
per_key AS (
    SELECT cpro, cpro || lpad(cmun, 3, '0') AS muni_key, sum(t1_1) AS total_pop, sum(t12_5) AS ed_uni_pop
    FROM census
    GROUP BY 1, 2
)
SELECT CAST(k.cpro AS INTEGER) AS prov_id, CAST(b.id_ine AS INTEGER) AS muni_id, b.rotulo AS muni_name,
       k.total_pop, k.ed_uni_pop, b.st_area_sh,
       CASE WHEN b.geom IS NOT NULL THEN 10000 * coalesce(s.area, 0) END AS sq_m, b.geom
FROM per_key k
JOIN boundaries b ON b.vintage = '20110101' AND b.id_ine = k.muni_key
LEFT JOIN shape_area s ON s.feature_id = b.feature_id
