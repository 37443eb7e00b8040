-- uses: scenario_impact
SELECT series_key, count(*) AS n_scenarios, sum(budget) AS total_budget, sum(impact) AS separate_impact,
       sum(min_total) AS min_total
FROM scenario_impact JOIN budget_scenarios USING (scenario_id)
WHERE status = 'optimal' AND series_key IS NOT NULL
GROUP BY series_key
