-- uses: ranked_lines, scenario_states
SELECT scenario_id, trial_budget, CASE WHEN is_feasible THEN 'optimal' ELSE 'infeasible' END AS status,
       CASE WHEN is_feasible
            THEN coalesce(sum(weight * (minimum + least(room, greatest(0, trial_budget - min_total - room_before)))), 0)
       END AS impact
FROM (
    SELECT scenario_id, trial_budget, min_total, NOT has_bad_bounds AND min_total <= trial_budget AS is_feasible
    FROM (SELECT *, unnest(generate_series(50, 500, 50))::INTEGER AS trial_budget FROM scenario_states)
)
LEFT JOIN ranked_lines USING (scenario_id)
GROUP BY scenario_id, trial_budget, is_feasible
