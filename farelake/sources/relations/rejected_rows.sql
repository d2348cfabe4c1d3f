-- The raw rows that fail a quality rule, with the names of all rules that they fail.
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN fails_missing_value THEN 'missing_value' END,
        CASE WHEN fails_outside_area THEN 'outside_area' END,
        CASE WHEN fails_distance THEN 'distance' END,
        CASE WHEN fails_duration THEN 'duration' END,
        CASE WHEN fails_passengers THEN 'passengers' END,
        CASE WHEN fails_amounts THEN 'amounts' END
    ) AS failed_rules
FROM judged_rows
WHERE NOT is_valid
