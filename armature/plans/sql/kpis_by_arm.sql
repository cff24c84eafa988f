-- The follow-up's part of the KPIs of both experiments.
SELECT * EXCLUDE (experiment) FROM (
${multi_experiment_kpis}
) WHERE experiment = 'followup'
