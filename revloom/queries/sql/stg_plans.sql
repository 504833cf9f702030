SELECT * FROM raw_plans
