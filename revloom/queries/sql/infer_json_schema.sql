-- uses: parts/file_records
WITH typed AS (
    SELECT table_name, field.key AS field_name,
           CASE json_type(field.value)
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
               WHEN 'DOUBLE' THEN 'double' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
               WHEN 'VARCHAR' THEN if(TRY_CAST(field.value ->> '$' AS DATE)::VARCHAR = (field.value ->> '$'), 'date', 'string')
           END AS kind
    FROM file_records, LATERAL json_each(record) AS field
)
SELECT table_name, field_name,
       CASE WHEN count(kind) = 0 THEN 'null'
            WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_rows, count(kind) AS filled_rows
FROM typed
GROUP BY table_name, field_name
