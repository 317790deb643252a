WITH links AS (
    SELECT DISTINCT src, dst FROM torrent_pairs
), corners AS (
    SELECT unnest([ab.src, ab.dst, bc.dst]) AS infohash
    FROM links ab JOIN links bc ON bc.src = ab.dst JOIN links ac ON ac.src = ab.src AND ac.dst = bc.dst
), degrees AS (
    SELECT infohash, count(*) AS degree FROM (SELECT unnest([src, dst]) AS infohash FROM links) GROUP BY ALL
)
SELECT infohash, degree, count(corners.infohash) AS triangles,
       CASE WHEN degree = 1 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END AS clustering
FROM degrees LEFT JOIN corners USING (infohash) GROUP BY infohash, degree
