-- Account codes held by two or more distinct profile ids.
SELECT code, COUNT(DISTINCT id) AS profile_count, list_sort(list_distinct(list(id))) AS profile_ids
FROM profiles
WHERE code IS NOT NULL
GROUP BY code
HAVING COUNT(DISTINCT id) >= 2
