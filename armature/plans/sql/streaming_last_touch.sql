-- The streamed last clicks end equal to the batch ones.
FROM (
${last_touch}
)
