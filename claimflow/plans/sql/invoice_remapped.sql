-- Every invoice row with its current consultation id and the ledger's column names.
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
)
SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consult_id) AS BIGINT)) AS BIGINT) AS consultation_id,
       f.old_consult_id,
       f."date" AS invoice_date,
       f.claim_id AS invoice_claim_id,
       f.payor AS insurance_name,
       f.corporate AS invoice_corporate,
       f.order_id AS invoice_order_id,
       f.order_id_2 AS invoice_order_id2,
       f.approve_konsul AS invoice_consult_fee,
       f.approve_obat AS invoice_rx_fee,
       f.invoice AS invoice_id,
       f.final_status,
       f.icdx
FROM invoice_feed f
LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
