-- Common table expressions (DuckDB) that state the geometry rules in plain arithmetic.
-- The query that follows reads `touching` and `service_gaps`; `compared` names the layer pairs.
features AS (
    SELECT layer, gid, coalesce(geometry.srid, 3857) AS srid, geometry.coords AS coords
    FROM (
        SELECT 'parcels' AS layer, gid, geometry FROM parcels
        UNION ALL SELECT 'zones', gid, geometry FROM zones
        UNION ALL SELECT 'blocks', gid, geometry FROM blocks
        UNION ALL SELECT 'services', gid, geometry FROM services
    )
    WHERE CASE WHEN layer = 'services' THEN geometry.kind = 'Point'
        ELSE geometry.kind IN ('Polygon', 'MultiPolygon') END
),
polygons AS (
    SELECT layer, gid, srid, generate_subscripts(coords, 1) AS part, unnest(coords) AS rings
    FROM features
),
rings AS (
    SELECT layer, gid, srid, part, generate_subscripts(list, 1) AS ring, unnest(list) AS points
    FROM (SELECT *, CASE WHEN len(rings) > 0 THEN rings ELSE [NULL] END AS list FROM polygons)
),
stored AS (
    SELECT layer, gid, srid, part, ring, generate_subscripts(list, 1) AS n, unnest(list) AS v,
        len(list) >= 4 AND list[1] = list[-1] AS closed,
        CASE WHEN srid > 32700 THEN 1e7 ELSE 0 END AS false_northing
    FROM (SELECT *, CASE WHEN len(points) > 0 THEN points ELSE [NULL] END AS list FROM rings)
),
usable AS (
    SELECT layer, gid
    FROM stored
    GROUP BY layer, gid
    HAVING CASE WHEN layer = 'services' THEN count(*) = 1 ELSE bool_and(closed) END
        AND bool_and(coalesce(CASE
            WHEN srid = 3857 THEN abs(v.x) <= 20037509 AND abs(v.y) <= 20037509
            WHEN srid = 4326 THEN abs(v.x) <= 180 AND abs(v.y) <= 85
            WHEN srid BETWEEN 32601 AND 32660 OR srid BETWEEN 32701 AND 32760
                THEN abs(v.x - 500000) <= 500000 AND abs(v.y - false_northing) <= 9400000
        END, false))
),
-- Inverse UTM by Krüger's series, with its coefficients evaluated for WGS 84.
utm AS (
    SELECT *,
        (v.y - false_northing) / (0.9996 * 6367449.1458234153e0) AS xi,
        (v.x - 500000) / (0.9996 * 6367449.1458234153e0) AS eta
    FROM stored JOIN usable USING (layer, gid)
),
conformal AS (
    SELECT *,
        xi - 8.377321640579486e-4 * sin(2 * xi) * cosh(2 * eta)
            - 5.905870152220203e-8 * sin(4 * xi) * cosh(4 * eta)
            - 1.673482665283997e-10 * sin(6 * xi) * cosh(6 * eta)
            - 2.164798110490642e-13 * sin(8 * xi) * cosh(8 * eta) AS north,
        eta - 8.377321640579486e-4 * cos(2 * xi) * sinh(2 * eta)
            - 5.905870152220203e-8 * cos(4 * xi) * sinh(4 * eta)
            - 1.673482665283997e-10 * cos(6 * xi) * sinh(6 * eta)
            - 2.164798110490642e-13 * cos(8 * xi) * sinh(8 * eta) AS east
    FROM utm
    WHERE srid > 32600
),
angles AS (
    SELECT layer, gid, part, ring, n,
        radians(srid % 100 * 6 - 183) + atan2(sinh(east), cos(north)) AS longitude,
        chi + 3.356551469132832e-3 * sin(2 * chi) + 6.571873198628e-6 * sin(4 * chi)
            + 1.7646404113e-8 * sin(6 * chi) + 5.3877538e-11 * sin(8 * chi) AS latitude
    FROM (SELECT *, asin(sin(north) / cosh(east)) AS chi FROM conformal)
    UNION ALL
    SELECT layer, gid, part, ring, n, radians(v.x), radians(v.y) FROM utm WHERE srid = 4326
),
vertices AS (
    SELECT layer, gid, part, ring, n, 6378137 * longitude AS x, 6378137 * asinh(tan(latitude)) AS y
    FROM angles
    UNION ALL
    SELECT layer, gid, part, ring, n, v.x, v.y FROM utm WHERE srid = 3857
),
feature_edges AS (
    SELECT layer, gid, part, ring, a.n, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM vertices AS a JOIN vertices AS b USING (layer, gid, part, ring)
    WHERE b.n = a.n + 1
),
-- Each parcel edge with its outward normal, 500 long, and the normal of the edge before it.
normals AS (
    SELECT *,
        sign(sum((x1 - x2) * (y1 + y2)) OVER (PARTITION BY gid, part, ring))
            * CASE WHEN ring = 1 THEN 1 ELSE -1 END AS side,
        sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS length
    FROM feature_edges
    WHERE layer = 'parcels' AND (x1 != x2 OR y1 != y2)
),
corners AS (
    SELECT *, atan2(px * ny - py * nx, px * nx + py * ny) AS turn
    FROM (
        SELECT *,
            coalesce(lag(nx) OVER along, arg_max(nx, n) OVER whole) AS px,
            coalesce(lag(ny) OVER along, arg_max(ny, n) OVER whole) AS py
        FROM (
            SELECT *, (y2 - y1) / length * side * 500 AS nx, (x1 - x2) / length * side * 500 AS ny
            FROM normals
        )
        WINDOW whole AS (PARTITION BY gid, part, ring),
            along AS (PARTITION BY gid, part, ring ORDER BY n)
    )
),
-- The convex pieces of all buffers: strips, fans and the services' 32-gons.
pieces AS (
    SELECT 'parcel_buffers' AS layer, gid,
        [[x1, y1], [x1 + nx, y1 + ny], [x2 + nx, y2 + ny], [x2, y2]] AS outline
    FROM corners
    UNION ALL
    SELECT 'parcel_buffers', gid, [[x1 + nx, y1 + ny], [x1, y1]] || [
        [x1 + px * cos(turn * i / chords) - py * sin(turn * i / chords),
            y1 + px * sin(turn * i / chords) + py * cos(turn * i / chords)]
        FOR i IN range(chords)]
    FROM (SELECT *, greatest(1, round(abs(degrees(turn)) / 11.25))::INT AS chords FROM corners)
    WHERE turn * side > 0
    UNION ALL
    SELECT 'service_buffers', gid,
        [[x + 500 * round(cos(pi() * i / 16), 15), y + 500 * round(sin(pi() * i / 16), 15)]
        FOR i IN range(32)]
    FROM vertices
    WHERE layer = 'services'
),
edges AS (
    SELECT layer, gid, 0 AS piece, n, x1, y1, x2, y2 FROM feature_edges
    UNION ALL
    SELECT layer, gid, piece, n, outline[n][1], outline[n][2],
        outline[n % len(outline) + 1][1], outline[n % len(outline) + 1][2]
    FROM (
        SELECT *, generate_subscripts(outline, 1) AS n
        FROM (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY outline) AS piece FROM pieces)
    )
    WHERE layer IN (SELECT layer FROM compared)
),
outlines AS (
    SELECT layer, gid, piece, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax
    FROM edges
    GROUP BY layer, gid, piece
),
nearby AS MATERIALIZED (
    SELECT a.layer, a.gid, a.piece, b.layer AS other_layer, b.gid AS other_gid
    FROM compared
    JOIN outlines AS a ON a.layer = compared.layer
    JOIN outlines AS b ON b.layer = compared.other_layer
        AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
),
edge_pairs AS (
    SELECT nearby.*,
        e.n AS e_n, e.x1 AS e_x, e.y1 AS e_y, f.n AS f_n, f.x1 AS f_x, f.y1 AS f_y,
        (e.x2 - e.x1) * (f.y1 - e.y1) - (e.y2 - e.y1) * (f.x1 - e.x1) AS f_start,
        (e.x2 - e.x1) * (f.y2 - e.y1) - (e.y2 - e.y1) * (f.x2 - e.x1) AS f_end,
        (f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1) AS e_start,
        (f.x2 - f.x1) * (e.y2 - f.y1) - (f.y2 - f.y1) * (e.x2 - f.x1) AS e_end,
        f_start * f_end <= 0 AND e_start * e_end <= 0
            AND least(e.x1, e.x2) <= greatest(f.x1, f.x2)
            AND least(f.x1, f.x2) <= greatest(e.x1, e.x2)
            AND least(e.y1, e.y2) <= greatest(f.y1, f.y2)
            AND least(f.y1, f.y2) <= greatest(e.y1, e.y2) AS meet,
        (f.y1 > e.y1) != (f.y2 > e.y1) AND (e_start > 0) = (f.y2 > e.y1) AS east_of_e,
        (e.y1 > f.y1) != (e.y2 > f.y1) AND (f_start > 0) = (e.y2 > f.y1) AS east_of_f
    FROM nearby
    JOIN edges AS e ON e.layer = nearby.layer AND e.gid = nearby.gid AND e.piece = nearby.piece
    JOIN edges AS f ON f.layer = other_layer AND f.gid = other_gid
    WHERE meet OR east_of_e OR east_of_f
),
-- Two outlines touch if their edges meet, or if a ring of one starts inside the other.
touching AS (
    SELECT layer, gid, other_layer, other_gid FROM edge_pairs WHERE meet
    UNION
    SELECT layer, gid, other_layer, other_gid FROM edge_pairs WHERE e_n = 1 AND east_of_e
    GROUP BY layer, gid, piece, other_layer, other_gid, e_x, e_y HAVING count(*) % 2 = 1
    UNION
    SELECT layer, gid, other_layer, other_gid FROM edge_pairs WHERE f_n = 1 AND east_of_f
    GROUP BY layer, gid, piece, other_layer, other_gid, f_x, f_y HAVING count(*) % 2 = 1
),
-- The distance from each parcel to every service whose position is within 5000 of its box.
service_gaps AS (
    SELECT gid, service_gid,
        CASE WHEN count(*) FILTER (east) % 2 = 1 THEN 0
            ELSE min(sqrt((wx - share * dx) ^ 2 + (wy - share * dy) ^ 2)) END AS dist
    FROM (
        SELECT e.gid, s.gid AS service_gid,
            s.x - x1 AS wx, s.y - y1 AS wy, x2 - x1 AS dx, y2 - y1 AS dy,
            least(greatest((wx * dx + wy * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS share,
            (y1 > s.y) != (y2 > s.y) AND (dx * wy - dy * wx > 0) = (y2 > s.y) AS east
        FROM outlines AS p
        JOIN vertices AS s ON s.x BETWEEN xmin - 5000 AND xmax + 5000
            AND s.y BETWEEN ymin - 5000 AND ymax + 5000
        JOIN feature_edges AS e ON e.layer = p.layer AND e.gid = p.gid
        WHERE p.layer = 'parcels' AND s.layer = 'services'
    )
    GROUP BY gid, service_gid
)
