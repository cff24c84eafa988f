-- One row per distinct user and active day.
SELECT DISTINCT uid, activity_date FROM user_activity
