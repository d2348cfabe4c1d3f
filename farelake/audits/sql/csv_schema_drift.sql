WITH required AS (
    SELECT source_file, true AS is_required, unnest([
        'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
        'dropoff_latitude', 'payment_type', 'fare_amount', 'tip_amount', 'tolls_amount',
        'total_amount'
    ]) AS column_name
    FROM loaded_files
), named AS (
    SELECT
        source_file,
        unnest(string_split(header, ',')) AS header_name,
        generate_subscripts(string_split(header, ','), 1)::INTEGER AS column_position
    FROM loaded_files
), present AS (
    SELECT *, lower(header_name) AS column_name
    FROM named
    QUALIFY column_position = min(column_position) OVER (PARTITION BY source_file, column_name)
), cells AS (
    SELECT
        source_file,
        trim(unnest(fields), ' ') AS field,
        generate_subscripts(fields, 1)::INTEGER AS column_position
    FROM loaded_lines
), inferred AS (
    SELECT
        source_file,
        column_position,
        CASE
            WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
            WHEN bool_and(
                regexp_full_match(field, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                AND try_cast(field AS TIMESTAMP) IS NOT NULL
            ) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    WHERE field <> ''
    GROUP BY ALL
)
SELECT
    source_file,
    column_name,
    header_name,
    column_position,
    is_required IS TRUE AS is_required,
    inferred_type,
    count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS type_drifts
FROM present
FULL JOIN required USING (source_file, column_name)
LEFT JOIN inferred USING (source_file, column_position)
