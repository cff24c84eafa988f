-- The last-click funnel with country letter case merged.
SELECT upper(click.country) AS country,
       click.event_type AS event_type,
       count(*) AS users,
       count_if(registered)::BIGINT AS converted,
       avg(registered::INTEGER) AS cvr,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY upper(click.country)) AS share
FROM (
${user_journeys}
)
WHERE click IS NOT NULL
GROUP BY upper(click.country), click.event_type
