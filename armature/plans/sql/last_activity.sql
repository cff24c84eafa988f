-- Each user's latest active day over all history.
SELECT uid, max(activity_date) AS activity_date
FROM user_activity
GROUP BY uid
