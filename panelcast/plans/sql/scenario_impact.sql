-- uses: scenario_states, allocate_budgets
SELECT scenario_id, n_lines, min_total, s.status,
       CASE WHEN s.status = 'optimal' THEN coalesce(sum(reduction), 0) END AS impact,
       CASE WHEN s.status = 'optimal' THEN coalesce(sum(spend), 0) END AS budget_used
FROM scenario_states AS s LEFT JOIN allocate_budgets USING (scenario_id)
GROUP BY scenario_id, n_lines, min_total, s.status
