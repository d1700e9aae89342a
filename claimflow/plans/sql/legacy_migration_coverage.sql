-- Per feed: rows, rows with an old id, rows the legacy map resolves, unmapped old ids, unresolved rows.
WITH mapped AS (
    SELECT DISTINCT old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), d AS (
    SELECT f.consultation_id AS own_id, f.old_consultation_id AS old_id, m.old_consult_id IS NOT NULL AS remapped
    FROM discharge_feed f LEFT JOIN mapped m ON f.old_consultation_id = m.old_consult_id
), i AS (
    SELECT f.consult_id AS own_id, f.old_consult_id AS old_id, m.old_consult_id IS NOT NULL AS remapped
    FROM invoice_feed f LEFT JOIN mapped m ON f.old_consult_id = m.old_consult_id
), both_feeds AS (
    SELECT 'discharge' AS feed, * FROM d
    UNION ALL
    SELECT 'invoice' AS feed, * FROM i
)
SELECT feed,
       COUNT(*) AS "rows",
       COUNT(old_id) AS with_old_id,
       SUM(CASE WHEN remapped THEN 1 ELSE 0 END)::BIGINT AS remapped,
       SUM(CASE WHEN old_id IS NOT NULL AND NOT remapped THEN 1 ELSE 0 END)::BIGINT AS old_id_unmapped,
       SUM(CASE WHEN NOT remapped AND own_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS unresolved
FROM both_feeds
GROUP BY feed
