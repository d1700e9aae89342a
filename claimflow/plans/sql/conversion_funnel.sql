-- Per consultation id: prescription-or-order, order and successful-discharge flags.
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), d AS (
    SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consultation_id) AS BIGINT)) AS BIGINT) AS consultation_id,
           f.status_discharge
    FROM discharge_feed f LEFT JOIN id_map m ON f.old_consultation_id = m.old_consult_id
), i AS (
    SELECT CAST(COALESCE(m.consultation_id, CAST(round(f.consult_id) AS BIGINT)) AS BIGINT) AS consultation_id
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
), ledger AS (
    SELECT COALESCE(d.consultation_id, i.consultation_id) AS consultation_id, d.status_discharge
    FROM d FULL JOIN i ON d.consultation_id = i.consultation_id
), ids AS (
    SELECT DISTINCT id AS consultation_id FROM consultation
)
SELECT ids.consultation_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM prescription p WHERE p.consult_id = ids.consultation_id)
                   OR EXISTS (SELECT 1 FROM consult_order_map o WHERE o.consultation_id = ids.consultation_id)
                 THEN 1 ELSE 0 END AS INTEGER) AS rx_flag,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM consult_order_map o WHERE o.consultation_id = ids.consultation_id)
                 THEN 1 ELSE 0 END AS INTEGER) AS order_flag,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM ledger l WHERE l.consultation_id = ids.consultation_id
                                 AND lower(l.status_discharge) LIKE '%success%')
                 THEN 1 ELSE 0 END AS INTEGER) AS success_flag
FROM ids
