-- uses: dim_customers, fct_invoices, mrr_snapshot, mrr_movements, churn_by_month, cohort_retention
WITH cells AS (
    SELECT 'dim_customers' AS model, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM dim_customers) ON COLUMNS(*))
    UNION ALL SELECT 'fct_invoices', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM fct_invoices) ON COLUMNS(*))
    UNION ALL SELECT 'mart_mrr', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM mrr_snapshot) ON COLUMNS(*))
    UNION ALL SELECT 'mart_mrr_movements', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM mrr_movements) ON COLUMNS(*))
    UNION ALL SELECT 'mart_churn', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM churn_by_month) ON COLUMNS(*))
    UNION ALL SELECT 'mart_cohort_retention', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM cohort_retention) ON COLUMNS(*))
), counted AS (
    SELECT model, name AS column_name, value[2] AS shown, count(*) AS n,
           CASE WHEN value[1] NOT IN ('VARCHAR', 'DATE') THEN value[2]::DOUBLE END AS number
    FROM cells
    GROUP BY ALL
)
SELECT model, column_name,
       sum(n)::BIGINT AS row_count,
       sum(if(shown IS NULL, n, 0))::BIGINT AS null_rows,
       count(shown) AS distinct_values,
       any_value(shown ORDER BY number, shown) AS min_value,
       any_value(shown ORDER BY number DESC, shown DESC) AS max_value,
       any_value(shown ORDER BY n DESC, number, shown) AS top_value,
       max(if(shown IS NULL, 0, n)) AS top_rows,
       distinct_values = 1 AND top_rows > 1 AS single_valued
FROM counted
GROUP BY model, column_name
