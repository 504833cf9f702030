-- The uploaded tables come first, so that they stand in for the stored raw tables in all that follows.
-- uses: load_raw_json, build_warehouse, publish_checked
SELECT 'load' AS step, 1 AS attempt, 'done' AS state, sum(row_count)::BIGINT AS row_count FROM load_raw_json
UNION ALL SELECT 'build', 1, 'done', sum(row_count)::BIGINT FROM build_warehouse WHERE kind = 'table'
UNION ALL SELECT 'test', 2, if(published, 'done', 'failed'), total_failures FROM publish_checked
UNION ALL SELECT 'export', 2, if(published, 'done', 'skipped'), rows_exported FROM publish_checked
