-- Arm of every bucket value of the log under the pilot and the follow-up splits.
SELECT ab_group,
       CASE WHEN ab_group BETWEEN 1 AND 5 THEN 'ON' WHEN ab_group BETWEEN 6 AND 100 THEN 'OFF' END AS pilot_arm,
       CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS followup_arm
FROM (SELECT DISTINCT ab_group FROM app_events)
