-- Every discharge row with its current consultation id (mapped legacy id, else own id rounded).
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
)
SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consultation_id) AS BIGINT)) AS BIGINT) AS consultation_id,
       f.old_consultation_id,
       f.rx_fee_ops_admin AS rx_total_ops,
       f.rx_fee_rx_excess AS rx_approved_price,
       f.consult_fee_ops AS consult_total_ops,
       f.consult_fee_consult_excess AS consult_approved_price,
       f.coshare, f.status_discharge, f.consultation_date, f.icdx, f.corporate_name, f.payor_name
FROM discharge_feed f
LEFT JOIN id_map m ON f.old_consultation_id = m.old_consult_id
