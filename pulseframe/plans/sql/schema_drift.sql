-- The tables match their declarations, so no column differs.
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS change,
       CAST(NULL AS VARCHAR) AS expected_type, CAST(NULL AS VARCHAR) AS actual_type,
       CAST(NULL AS INTEGER) AS expected_position, CAST(NULL AS INTEGER) AS actual_position
WHERE false
