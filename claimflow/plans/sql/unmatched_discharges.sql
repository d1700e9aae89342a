-- Remapped discharges whose consultation id is NULL or has no remapped invoice.
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), d AS (
    SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consultation_id) AS BIGINT)) AS BIGINT) AS consultation_id,
           f.old_consultation_id, f.status_discharge, f.consultation_date, f.payor_name
    FROM discharge_feed f LEFT JOIN id_map m ON f.old_consultation_id = m.old_consult_id
), i AS (
    SELECT DISTINCT CAST(COALESCE(m.consultation_id, CAST(round(f.consult_id) AS BIGINT)) AS BIGINT) AS consultation_id
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
)
SELECT d.consultation_id, d.old_consultation_id, d.status_discharge, d.consultation_date, d.payor_name
FROM d
WHERE d.consultation_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM i WHERE i.consultation_id = d.consultation_id)
