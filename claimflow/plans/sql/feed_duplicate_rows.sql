-- Rows delivered more than once in either claim feed (equal in every column), with copy counts.
SELECT 'discharge' AS feed, CAST(round(consultation_id) AS BIGINT) AS feed_id, old_consultation_id AS old_id,
       COUNT(*) AS copies
FROM discharge_feed
GROUP BY consultation_id, old_consultation_id, rx_fee_ops_admin, rx_fee_rx_excess, consult_fee_ops,
         consult_fee_consult_excess, coshare, status_discharge, consultation_date, icdx, corporate_name, payor_name
HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoice' AS feed, CAST(round(consult_id) AS BIGINT) AS feed_id, old_consult_id AS old_id, COUNT(*) AS copies
FROM invoice_feed
GROUP BY consult_id, old_consult_id, "date", claim_id, payor, corporate, order_id, order_id_2, approve_konsul,
         approve_obat, invoice, final_status, icdx
HAVING COUNT(*) > 1
