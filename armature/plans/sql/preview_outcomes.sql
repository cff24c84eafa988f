-- First five pilot arm outcome rows in key order, NULL first.
FROM (
${outcomes_by_arm}
)
ORDER BY uid NULLS FIRST, country NULLS FIRST, "date" NULLS FIRST, arm NULLS FIRST
LIMIT 5
