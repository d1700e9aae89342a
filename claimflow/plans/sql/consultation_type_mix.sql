-- Current consultations with a creation time per local month (UTC + 7 hours) and type:
-- 'GP' when the department exists and is 1 or 28, else 'SP'.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingest_date DESC NULLS LAST,
                     old_consult_id DESC NULLS LAST, doctor_id DESC NULLS LAST, department_id DESC NULLS LAST,
                     patient_profile_id DESC NULLS LAST, patient_user_id DESC NULLS LAST,
                     consultation_status DESC NULLS LAST, insurance_data DESC NULLS LAST,
                     patient_profile_data DESC NULLS LAST
        ) AS rn
        FROM consultation
    ) v WHERE rn = 1
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', c.created_at + INTERVAL 7 HOUR) AS DATE)) AS DATE) AS month,
       CASE WHEN d.id IN (1, 28) THEN 'GP' ELSE 'SP' END AS consultation_type,
       COUNT(*) AS consultations,
       CAST(SUM(CASE WHEN c.consultation_status = 'COMPLETED' THEN 1 ELSE 0 END) AS BIGINT) AS completed
FROM cur c LEFT JOIN department d ON c.department_id = d.id
WHERE c.created_at IS NOT NULL
GROUP BY 1, 2
