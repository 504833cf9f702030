-- uses: parts/checked_files
SELECT file_id, table_name, generate_subscripts(records, 1)::INT - 1 AS position, unnest(records) AS record
FROM checked_files
WHERE readable
