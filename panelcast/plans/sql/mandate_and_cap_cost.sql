-- uses: spending_lines, scenario_states, allocate_budgets
SELECT scenario_id, sum(weight * spend) AS impact,
       sum(weight * (low + least(room, greatest(0, budget - low_total - room_before)))) AS impact_no_mandates,
       sum(weight * (minimum + CASE WHEN place = 1 AND weight > 0 THEN budget - min_total ELSE 0 END))
           AS impact_no_caps,
       coalesce(max(weight) FILTER (weight > 0 AND (cap IS NULL OR spend < cap)), 0) AS marginal_weight
FROM (
    SELECT *, row_number() OVER w AS place, sum(low) OVER (PARTITION BY scenario_id) AS low_total,
           coalesce(sum(room) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS room_before
    FROM (
        SELECT spending_lines.*, budget, min_total, spend, least(minimum, 0) AS low,
               CASE WHEN weight > 0 THEN coalesce(cap - low, 'inf'::DOUBLE) ELSE 0 END AS room
        FROM spending_lines JOIN scenario_states USING (scenario_id) JOIN allocate_budgets USING (line_id)
        WHERE spend IS NOT NULL
    )
    WINDOW w AS (PARTITION BY scenario_id ORDER BY weight DESC, line_id)
)
GROUP BY scenario_id
