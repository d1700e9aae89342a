-- Patients by the local month of their first completed consultation and the months in which they come back.
WITH active AS (
    SELECT DISTINCT patient_profile_id AS profile, CAST(date_trunc('month', timezone('UTC', created_at) + INTERVAL 7 HOUR) AS DATE) AS month
    FROM consultation
    WHERE consultation_status = 'COMPLETED' AND patient_profile_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT *, min(month) OVER (PARTITION BY profile) AS cohort_month FROM active
), sizes AS (
    SELECT cohort_month, count(DISTINCT profile) AS cohort_profiles FROM cohorts GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_profiles,
       count(*) AS active_profiles, count(*) / cohort_profiles AS share
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_profiles
