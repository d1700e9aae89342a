-- One row per consultation id: latest created_at, updated_at, ingest_date (NULL lowest),
-- remaining ties broken by the row's own values in column order (NULL lowest).
SELECT id, old_consult_id, ingest_date, created_at, updated_at, doctor_id, department_id, patient_profile_id,
       patient_user_id, consultation_status, insurance_data, patient_profile_data
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingest_date DESC NULLS LAST,
                 old_consult_id DESC NULLS LAST, doctor_id DESC NULLS LAST, department_id DESC NULLS LAST,
                 patient_profile_id DESC NULLS LAST, patient_user_id DESC NULLS LAST,
                 consultation_status DESC NULLS LAST, insurance_data DESC NULLS LAST,
                 patient_profile_data DESC NULLS LAST
    ) AS rn
    FROM consultation
) v
WHERE rn = 1
