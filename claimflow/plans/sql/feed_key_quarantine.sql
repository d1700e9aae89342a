-- Feed rows whose remapped id is NULL (no_id) or matches no consultation id (unknown_id).
WITH id_map AS (
    SELECT DISTINCT id AS consultation_id, old_consult_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), feeds AS (
    SELECT 'discharge' AS feed, CAST(round(f.consultation_id) AS BIGINT) AS feed_id, f.old_consultation_id AS old_id,
           CAST(COALESCE(m.consultation_id, CAST(round(f.consultation_id) AS BIGINT)) AS BIGINT) AS resolved_id
    FROM discharge_feed f LEFT JOIN id_map m ON f.old_consultation_id = m.old_consult_id
    UNION ALL
    SELECT 'invoice' AS feed, CAST(round(f.consult_id) AS BIGINT) AS feed_id, f.old_consult_id AS old_id,
           CAST(COALESCE(m.consultation_id, CAST(round(f.consult_id) AS BIGINT)) AS BIGINT) AS resolved_id
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_consult_id
)
SELECT feed, CASE WHEN resolved_id IS NULL THEN 'no_id' ELSE 'unknown_id' END AS reason, feed_id, old_id, resolved_id
FROM feeds
WHERE resolved_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM consultation c WHERE c.id = feeds.resolved_id)
