-- The ledger twice, from the rows received before 2024-02-01 and from all rows, compared as sets.
WITH arrived AS (
    SELECT feed, feed_id, old_id, min(received_on) AS day FROM feed_arrival GROUP BY ALL
), c AS (
    SELECT false AS latest, * FROM consultation WHERE ingest_date < DATE '2024-02-01' UNION ALL SELECT true, * FROM consultation
), d AS (
    SELECT l.latest, f.* FROM discharge_feed f CROSS JOIN (VALUES (false), (true)) l(latest)
    LEFT JOIN arrived a ON a.feed = 'discharge' AND a.feed_id IS NOT DISTINCT FROM f.consultation_id AND a.old_id IS NOT DISTINCT FROM f.old_consultation_id
    WHERE l.latest OR a.day IS NULL OR a.day < DATE '2024-02-01'
), i AS (
    SELECT l.latest, f.* FROM invoice_feed f CROSS JOIN (VALUES (false), (true)) l(latest)
    LEFT JOIN arrived a ON a.feed = 'invoice' AND a.feed_id IS NOT DISTINCT FROM f.consult_id AND a.old_id IS NOT DISTINCT FROM f.old_consult_id
    WHERE l.latest OR a.day IS NULL OR a.day < DATE '2024-02-01'
), id_map AS (
    SELECT DISTINCT latest, id AS new_id, old_consult_id AS old_id FROM c WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), sent AS (
    SELECT coalesce(m.new_id, CAST(round(d.consultation_id) AS BIGINT)) AS cid, d.* FROM d LEFT JOIN id_map m ON m.latest = d.latest AND m.old_id = d.old_consultation_id
), billed AS (
    SELECT coalesce(m.new_id, CAST(round(i.consult_id) AS BIGINT)) AS cid, i.* FROM i LEFT JOIN id_map m ON m.latest = i.latest AND m.old_id = i.old_consult_id
), ledger AS (
    SELECT DISTINCT coalesce(s.latest, b.latest) AS latest, coalesce(s.cid, b.cid) AS consultation_id,
           CAST(timezone('UTC', coalesce(b."date", s.consultation_date)) AS DATE) AS invoice_date,
           s.rx_fee_ops_admin AS rx_total_ops, s.rx_fee_rx_excess AS rx_approved_price, s.consult_fee_ops AS consult_total_ops,
           s.consult_fee_consult_excess AS consult_approved_price, s.coshare, s.status_discharge, s.consultation_date, s.corporate_name, s.payor_name,
           b.claim_id AS invoice_claim_id, b.order_id AS invoice_order_id, b.order_id_2 AS invoice_order_id2, b.approve_konsul AS invoice_consult_fee,
           b.approve_obat AS invoice_rx_fee, b.invoice AS invoice_id, b.final_status, coalesce(b.icdx, s.icdx) AS icdx,
           coalesce(b.corporate, s.corporate_name) AS invoice_corporate, b.payor AS insurance_name
    FROM sent s FULL JOIN billed b ON b.latest = s.latest AND b.cid = s.cid
), latest AS (SELECT * EXCLUDE (latest) FROM ledger WHERE latest), first AS (SELECT * EXCLUDE (latest) FROM ledger WHERE NOT latest)
SELECT 'added' AS change, * FROM (SELECT * FROM latest EXCEPT SELECT * FROM first)
UNION ALL SELECT 'removed', * FROM (SELECT * FROM first EXCEPT SELECT * FROM latest)
