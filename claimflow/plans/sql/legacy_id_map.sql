-- Legacy-to-new consultation id pairs ingested before the migration cutoff.
SELECT DISTINCT id AS consultation_id, old_consult_id
FROM consultation
WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
