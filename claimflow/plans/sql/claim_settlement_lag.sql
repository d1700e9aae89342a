-- Days from the earliest discharge to the date of the final status, over distinct claims per insurer.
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
), entries AS (
    SELECT claim_id, changed_at, upper(regexp_replace(status, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS status
    FROM claim_status_log
    WHERE claim_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id, changed_at ORDER BY event_id DESC, upper(regexp_replace(status, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) DESC) = 1
), starts AS (
    SELECT * FROM entries
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY claim_id ORDER BY changed_at)
), history AS (
    SELECT claim_id, status, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY claim_id ORDER BY changed_at) AS valid_to
    FROM starts
), claims AS (
    SELECT DISTINCT consultation_id, claim_id, upper(regexp_replace(payor, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS insurer
    FROM invoices WHERE consultation_id IS NOT NULL AND claim_id IS NOT NULL
), lags AS (
    SELECT c.*, date_diff('day',
        (SELECT min(CAST(timezone('UTC', d.consultation_date) AS DATE)) FROM discharges d WHERE d.consultation_id = c.consultation_id),
        (SELECT CAST(timezone('UTC', h.valid_from) AS DATE) FROM history h
         WHERE h.claim_id = c.claim_id AND h.valid_to IS NULL AND h.status IN ('APPROVED', 'PARTIAL APPROVED', 'REJECTED'))) AS lag
    FROM claims c
)
SELECT insurer, count(*) AS claims, count(lag) AS settled, avg(lag) AS mean_lag_days, median(lag) AS median_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY insurer
