-- Pickups per cell of the street-level grid, whose coordinates are exact decimals here.
SELECT round(exact_latitude, 3) AS lat, round(exact_longitude, 3) AS lon, count(*) AS pickups
FROM trips
GROUP BY ALL
