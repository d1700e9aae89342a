-- Remapped invoices whose consultation id is NULL or has no remapped discharge.
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), i AS (
    SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consult_id) AS BIGINT)) AS BIGINT) AS consultation_id,
           f.old_consult_id, f.claim_id AS invoice_claim_id, f."date" AS invoice_date, f.payor AS insurance_name,
           f.final_status
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
), d AS (
    SELECT DISTINCT CAST(COALESCE(m.consultation_id, CAST(round(f.consultation_id) AS BIGINT)) AS BIGINT) AS consultation_id
    FROM discharge_feed f LEFT JOIN id_map m ON f.old_consultation_id = m.old_consult_id
)
SELECT i.consultation_id, i.old_consult_id, i.invoice_claim_id, i.invoice_date, i.insurance_name, i.final_status
FROM i
WHERE i.consultation_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM d WHERE d.consultation_id = i.consultation_id)
