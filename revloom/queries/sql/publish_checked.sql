-- uses: data_test_suite, export_csv_extracts
SELECT count(*) AS tests_run, count(*) FILTER (failures > 0) AS failed_tests, sum(failures)::BIGINT AS total_failures,
       sum(failures) = 0 AS published,
       if(sum(failures) = 0, (SELECT sum(row_count) FROM export_csv_extracts), 0)::BIGINT AS rows_exported
FROM data_test_suite
