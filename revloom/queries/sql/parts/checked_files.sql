-- Each uploaded file with its array elements; readable if it is an array of nothing but objects.
SELECT *, coalesce(len(list_filter(records, lambda r: json_type(r) IS DISTINCT FROM 'OBJECT')) = 0, false) AS readable
FROM (
    SELECT file_id, table_name,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS records
    FROM source_files
)
