-- uses: spending_lines
SELECT scenario_id, series_key, budget, count(line_id) AS n_lines, coalesce(sum(minimum), 0) AS min_total,
       coalesce(bool_or(minimum > cap), false) AS has_bad_bounds,
       CASE WHEN isfinite(budget) IS NOT TRUE THEN 'no_budget' WHEN has_bad_bounds THEN 'bad_bounds'
            WHEN min_total > budget THEN 'mandates_exceed_budget' ELSE 'optimal' END AS status
FROM budget_scenarios LEFT JOIN spending_lines USING (scenario_id)
GROUP BY scenario_id, series_key, budget
