WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM txn_store WHERE ts IS NOT NULL
), cohorts AS (
  SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week,
       CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS users,
       cohort_users,
       count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
