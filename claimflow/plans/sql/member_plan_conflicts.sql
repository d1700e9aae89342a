-- Member cards on several plans, on no plan, or on one plan plus a NULL plan.
WITH per AS (
    SELECT member_code,
           COUNT(DISTINCT assigned_plan_id) AS plan_count,
           list_sort(list_distinct(list(assigned_plan_id) FILTER (WHERE assigned_plan_id IS NOT NULL))) AS plan_ids,
           bool_or(assigned_plan_id IS NULL) AS has_null_plan
    FROM plan_member
    WHERE member_code IS NOT NULL
    GROUP BY member_code
)
SELECT member_code, plan_count, COALESCE(plan_ids, []::BIGINT[]) AS plan_ids, has_null_plan
FROM per
WHERE plan_count <> 1 OR has_null_plan
