-- uses: parts/tenures
SELECT *,
       round(30000 * early_cancels / nullif(early_days, 0)) / 10 AS early_monthly_pct,
       round(30000 * late_cancels / nullif(late_days, 0)) / 10 AS late_monthly_pct,
       round(10 * early_cancels * late_days / nullif(early_days * late_cancels, 0)) / 10 AS hazard_ratio,
       round(1000 * early_cancels / nullif(early_cancels + late_cancels, 0)) / 10 AS early_share_pct
FROM (
    SELECT count(*) FILTER (canceled AND tenure <= 90) AS early_cancels,
           count(*) FILTER (canceled AND tenure > 90) AS late_cancels,
           ifnull(sum(least(tenure, 90)), 0)::BIGINT AS early_days,
           ifnull(sum(greatest(tenure - 90, 0)), 0)::BIGINT AS late_days
    FROM tenures
)
