-- Invoices (remapped, dated, tied to a consultation) per upper-cased trimmed insurer and invoice
-- month: count, mean and max of days from the consultation's UTC creation date to the invoice's UTC date.
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), i AS (
    SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consult_id) AS BIGINT)) AS BIGINT) AS consultation_id,
           f."date" AS invoice_date, f.payor AS insurance_name
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
), cur AS (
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
SELECT upper(regexp_replace(i.insurance_name, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS insurer,
       CAST(date_trunc('month', CAST(timezone('UTC', i.invoice_date) AS DATE)) AS DATE) AS month,
       COUNT(*) AS invoices,
       CAST(AVG(date_diff('day', CAST(timezone('UTC', c.created_at) AS DATE), CAST(timezone('UTC', i.invoice_date) AS DATE))) AS DOUBLE) AS mean_lag_days,
       CAST(MAX(date_diff('day', CAST(timezone('UTC', c.created_at) AS DATE), CAST(timezone('UTC', i.invoice_date) AS DATE))) AS INTEGER) AS max_lag_days
FROM i JOIN cur c ON i.consultation_id = c.id
WHERE i.invoice_date IS NOT NULL
GROUP BY 1, 2
