-- Consultation ids whose rows carry two or more distinct non-NULL statuses: distinct row count,
-- the statuses ascending and the current version's status.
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
), per AS (
    SELECT id, list_sort(list_distinct(list(consultation_status) FILTER (WHERE consultation_status IS NOT NULL))) AS statuses
    FROM consultation
    GROUP BY id
    HAVING COUNT(DISTINCT consultation_status) >= 2
), versions AS (
    SELECT id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM consultation) d GROUP BY id
)
SELECT p.id AS consultation_id, v.versions, p.statuses, c.consultation_status AS current_status
FROM per p JOIN versions v ON p.id = v.id LEFT JOIN cur c ON p.id = c.id
