-- uses: pooled_places, ranked_lines, scenario_states
SELECT series_key, n_scenarios, total_budget, separate_impact,
       coalesce(sum(weight * (minimum + least(room, greatest(0, total_budget - min_total - pool_before)))), 0)
           AS pooled_impact
FROM pooled_places
LEFT JOIN (
    SELECT series_key, weight, minimum, room, coalesce(sum(room) OVER (
        PARTITION BY series_key ORDER BY weight DESC, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS pool_before
    FROM ranked_lines JOIN scenario_states USING (scenario_id)
    WHERE status = 'optimal'
) USING (series_key)
GROUP BY series_key, n_scenarios, total_budget, separate_impact
