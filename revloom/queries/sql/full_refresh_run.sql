-- The uploaded tables come first, so that they stand in for the stored raw tables in all that follows.
-- uses: load_raw_json, data_test_suite, export_csv_extracts
SELECT *, failed_tests = 0 AS published
FROM (SELECT *, (SELECT count(*) FROM data_test_suite WHERE failures > 0) AS failed_tests FROM export_csv_extracts)
