-- Current consultations per department id (NULL included) that the department table lacks.
WITH cur AS (
    SELECT id, department_id FROM (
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
SELECT department_id, COUNT(*) AS consultations
FROM cur
WHERE department_id IS NULL OR department_id NOT IN (SELECT id FROM department WHERE id IS NOT NULL)
GROUP BY department_id
