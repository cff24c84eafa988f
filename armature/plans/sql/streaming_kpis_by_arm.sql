-- The streamed KPIs end equal to the batch KPIs.
FROM (
${kpis_by_arm}
)
