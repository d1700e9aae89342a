-- Remapped invoices per upper-cased trimmed insurer and UTC invoice month: counts per
-- upper-cased trimmed status and rejected / (approved + partially approved + rejected).
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), i AS (
    SELECT f."date" AS invoice_date,
           upper(regexp_replace(f.payor, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS insurer,
           upper(regexp_replace(f.final_status, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS status
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
), g AS (
    SELECT insurer,
           CAST(date_trunc('month', CAST(timezone('UTC', invoice_date) AS DATE)) AS DATE) AS month,
           COUNT(*) AS invoices,
           COUNT(*) FILTER (WHERE status = 'APPROVED') AS approved,
           COUNT(*) FILTER (WHERE status = 'PARTIAL APPROVED') AS partial_approved,
           COUNT(*) FILTER (WHERE status = 'REJECTED') AS rejected,
           COUNT(*) FILTER (WHERE status = 'PENDING') AS pending
    FROM i
    GROUP BY 1, 2
)
SELECT insurer, month, invoices, approved, partial_approved, rejected, pending,
       CASE WHEN approved + partial_approved + rejected > 0
            THEN CAST(rejected AS DOUBLE) / (approved + partial_approved + rejected) END AS rejection_rate
FROM g
