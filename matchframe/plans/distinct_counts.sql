-- Distinct non-null values per raw match column.
WITH raw_columns AS (
    SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, data_type
    FROM information_schema.columns WHERE table_name = 'match_summary'
),
raw_long AS (
    SELECT column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM match_summary)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
)
SELECT c.column_name,
       (SELECT count(DISTINCT l.value) FROM raw_long l WHERE l.column_name = c.column_name
            AND NOT (c.data_type = 'DOUBLE' AND l.value = 'nan')) AS unique_values
FROM raw_columns c
