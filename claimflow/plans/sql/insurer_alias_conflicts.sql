-- Insurer lookup keys (kind, lower-cased white-space-trimmed alias) that map to several names.
WITH keyed AS (
    SELECT alias_kind,
           lower(regexp_replace(alias, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g')) AS key,
           insurance_name
    FROM insurer_alias
)
SELECT alias_kind, key, list_sort(list_distinct(list(insurance_name) FILTER (WHERE insurance_name IS NOT NULL))) AS names
FROM keyed
WHERE key IS NOT NULL
GROUP BY alias_kind, key
HAVING COUNT(DISTINCT insurance_name) >= 2
