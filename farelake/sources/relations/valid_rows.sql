-- The raw rows that meet every quality rule, copies included.
SELECT * FROM judged_rows WHERE is_valid
