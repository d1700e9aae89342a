-- Each check on its own over the remapped invoices that have a claim id.
WITH id_map AS (
    SELECT DISTINCT id AS new_id, old_consult_id AS old_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), invoices AS (
    SELECT coalesce(m.new_id, CAST(round(f.consult_id) AS BIGINT)) AS consultation_id, f.* EXCLUDE (consult_id)
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_id
), discharges AS (
    SELECT coalesce(m.new_id, CAST(round(f.consultation_id) AS BIGINT)) AS consultation_id, f.* EXCLUDE (consultation_id)
    FROM discharge_feed f LEFT JOIN id_map m ON f.old_consultation_id = m.old_id
), claims AS (
    SELECT * FROM invoices WHERE claim_id IS NOT NULL
), numbers AS (
    SELECT claim_id, regexp_replace(order_id, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS number FROM claims WHERE approve_obat > 0
    UNION SELECT claim_id, regexp_replace(order_id_2, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') FROM claims WHERE approve_obat > 0
)
SELECT claim_id AS invoice_claim_id, 'order_unknown' AS issue FROM numbers
WHERE number <> '' AND number NOT IN (SELECT CAST(id AS VARCHAR) FROM med_order)
UNION SELECT claim_id, 'order_cancelled' FROM numbers
WHERE number IN (SELECT CAST(id AS VARCHAR) FROM med_order WHERE upper(regexp_replace(order_status, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) IN ('CANCELLED', 'RETURNED'))
UNION SELECT a.claim_id, 'billed_twice' FROM claims a JOIN claims b ON a.consultation_id = b.consultation_id AND a.claim_id <> b.claim_id
UNION SELECT claim_id, 'no_success' FROM claims
WHERE upper(regexp_replace(final_status, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) IN ('APPROVED', 'PARTIAL APPROVED') AND consultation_id IS NOT NULL
  AND consultation_id NOT IN (SELECT consultation_id FROM discharges WHERE consultation_id IS NOT NULL AND lower(status_discharge) LIKE '%success%')
