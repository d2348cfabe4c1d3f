WITH spread AS (
    SELECT
        lat + 0.001 * unnest([-1, -1, -1, 0, 0, 0, 1, 1, 1]) AS to_lat,
        lon + 0.001 * unnest([-1, 0, 1, -1, 0, 1, -1, 0, 1]) AS to_lon,
        unnest([1, 2, 1, 2, 4, 2, 1, 2, 1]) AS weight,
        pickups
    FROM street_cells
)
SELECT
    to_lat::DOUBLE AS lat_grid,
    to_lon::DOUBLE AS lon_grid,
    coalesce(max(pickups) FILTER (weight = 4), 0) AS trip_count,
    sum(pickups * weight) / 16 AS smoothed_count
FROM spread
GROUP BY ALL
