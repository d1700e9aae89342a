-- Distinct member cards per payor and corporate name.
WITH dim AS (
    SELECT DISTINCT m.member_code, p.payor_code, p.name AS payor_name, c.name AS corporate_name
    FROM plan_member m
    LEFT JOIN assigned_plan a ON a.id = m.assigned_plan_id
    LEFT JOIN organization p ON p.id = a.payor_id
    LEFT JOIN organization c ON c.id = a.corporate_id
)
SELECT payor_name, corporate_name, COUNT(DISTINCT member_code) AS members
FROM dim
GROUP BY payor_name, corporate_name
