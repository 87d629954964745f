WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT distributor_id, date_trunc('month', min(onboarding_date))::DATE AS cohort_month
          FROM stage_distributors WHERE distributor_id IS NOT NULL GROUP BY distributor_id)
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT distributor_id) AS active_distributors,
       ((active_distributors * 100000 // cohort_size) * 0.001)::DECIMAL(5, 2) AS retention_pct,
       coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_ngn
FROM sales JOIN members USING (distributor_id)
WHERE transaction_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
