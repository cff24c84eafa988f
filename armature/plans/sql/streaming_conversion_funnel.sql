-- The streamed funnel ends equal to the batch funnel.
FROM (
${conversion_funnel}
)
