SELECT DISTINCT trip_key.*, seconds / 60 AS trip_duration_min, pickup_month FROM valid_rows
