-- Last-click conversion per raw country, method and UTC day of the last click.
SELECT click.country AS country,
       click.event_type AS event_type, CAST(epoch_ms(click.ts_ms) AS DATE) AS "date",
       count(*) AS users,
       count_if(registered)::BIGINT AS converted,
       avg(registered::INTEGER) AS cvr
FROM (
${user_journeys}
)
WHERE click IS NOT NULL
GROUP BY ALL
