-- Registration rate and share per raw country and last-clicked method, treated pilot users, first three days.
SELECT click.country AS country,
       click.event_type AS event_type,
       count(*) AS users,
       count_if(registered)::BIGINT AS converted,
       avg(registered::INTEGER) AS cvr,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY click.country) AS share
FROM (
${user_journeys}
)
WHERE click IS NOT NULL
GROUP BY click.country, click.event_type
