-- Periods of one status per claim: neighbouring log entries with equal status are one period.
WITH entries AS (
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
)
SELECT claim_id, status, valid_from, valid_to FROM history
