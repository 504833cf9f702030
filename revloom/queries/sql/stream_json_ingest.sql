-- uses: parts/checked_files
SELECT file_id, table_name,
       CASE WHEN table_name NOT IN ('customers', 'plans', 'subscriptions', 'subscription_events', 'invoices')
            THEN 'ignored' WHEN readable THEN 'loaded' ELSE 'rejected' END AS outcome,
       if(outcome = 'loaded', len(records), 0) AS row_count
FROM checked_files
