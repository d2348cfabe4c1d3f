-- The lowest zone that holds each end of a trip, by counting the edges east of the point.
WITH edges AS (
    SELECT zone_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM city_zones
    WHERE len(boundary) >= 3
        AND list_count([corner.lon + corner.lat FOR corner IN boundary]) = len(boundary)
), points AS (
    SELECT trip_id, true AS is_pickup, pickup_latitude AS y, pickup_longitude AS x FROM stored_trips
    UNION ALL
    SELECT trip_id, false, dropoff_latitude, dropoff_longitude FROM stored_trips
), holders AS (
    SELECT trip_id, is_pickup, zone_id
    FROM points
    JOIN edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    GROUP BY ALL
    HAVING count(*) FILTER (x < a.lon + (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat)) % 2 = 1
)
SELECT
    trip_id,
    min(zone_id) FILTER (is_pickup) AS pickup_zone_id,
    min(zone_id) FILTER (NOT is_pickup) AS dropoff_zone_id
FROM holders
GROUP BY ALL
