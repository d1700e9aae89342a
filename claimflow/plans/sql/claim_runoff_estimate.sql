-- Chain ladder: cumulative amounts by delay, growth factors over the known cells, and their product.
WITH id_map AS (
    SELECT DISTINCT id AS new_id, old_consult_id AS old_id
    FROM consultation
    WHERE old_consult_id IS NOT NULL AND ingest_date < DATE '2024-02-10'
), invoices AS (
    SELECT coalesce(m.new_id, CAST(round(f.consult_id) AS BIGINT)) AS consultation_id, f.* EXCLUDE (consult_id)
    FROM invoice_feed f LEFT JOIN id_map m ON f.old_consult_id = m.old_id
), visits AS (
    SELECT id, created_at FROM consultation
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST) = 1
), billed AS (
    SELECT DISTINCT i.* EXCLUDE (old_consult_id), upper(regexp_replace(payor, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS insurer,
           date_trunc('month', timezone('UTC', v.created_at) + INTERVAL 7 HOUR) AS m
    FROM invoices i JOIN visits v ON v.id = i.consultation_id AND v.created_at IS NOT NULL
), cells AS (
    SELECT insurer, m, coalesce(approve_konsul, 0) + coalesce(approve_obat, 0) AS amount,
           CASE WHEN timezone('UTC', "date") >= TIMESTAMP '2022-01-01'
                THEN greatest(date_diff('month', m, date_trunc('month', timezone('UTC', "date"))), 0) ELSE 0 END AS k
    FROM billed
), months AS (
    SELECT insurer, m, date_diff('month', m, (SELECT max(m) FROM cells)) AS age, sum(amount) AS outcome FROM cells GROUP BY 1, 2
), c AS (
    SELECT a.insurer, a.m, a.age, CAST(s.k AS BIGINT) AS k, coalesce(sum(x.amount), 0) AS total
    FROM months a JOIN (SELECT unnest(range(0, 600)) AS k) s ON s.k <= a.age
    LEFT JOIN cells x ON x.insurer IS NOT DISTINCT FROM a.insurer AND x.m = a.m AND x.k <= s.k
    GROUP BY ALL
), f AS (
    SELECT c.insurer, c.k, CASE WHEN sum(c.total) = 0 THEN 1 ELSE CAST(sum(n.total) AS DOUBLE) / CAST(sum(c.total) AS DOUBLE) END AS factor
    FROM c JOIN c n ON n.insurer IS NOT DISTINCT FROM c.insurer AND n.m = c.m AND n.k = c.k + 1
    GROUP BY 1, 2
)
SELECT a.insurer, CAST(a.m AS DATE) AS visit_month, c.total AS invoiced,
       CAST(c.total AS DOUBLE) * coalesce((SELECT product(f.factor) FROM f WHERE f.insurer IS NOT DISTINCT FROM a.insurer AND f.k >= a.age), 1) AS expected,
       a.outcome
FROM months a JOIN c ON c.insurer IS NOT DISTINCT FROM a.insurer AND c.m = a.m AND c.k = a.age
