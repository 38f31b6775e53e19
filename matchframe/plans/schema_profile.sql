-- Position, name, type and non-null count of each raw match column.
WITH raw_columns AS (
    SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, data_type
    FROM information_schema.columns WHERE table_name = 'match_summary'
),
raw_long AS (
    SELECT column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM match_summary)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
)
SELECT c.position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(c.data_type) END
           AS data_type,
       (SELECT count(*) FROM raw_long l WHERE l.column_name = c.column_name) AS non_null_count
FROM raw_columns c
