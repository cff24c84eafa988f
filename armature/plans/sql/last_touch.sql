-- Each treated pilot user's last signup click in the first three days.
SELECT uid, click.country AS country, click.event_type AS event_type, click.ts_ms AS ts_ms, click.event_id AS event_id
FROM (
${user_journeys}
)
WHERE click IS NOT NULL
