-- uses: ranked_lines, scenario_states
SELECT line_id, scenario_id, sector, CASE WHEN s.status = 'optimal' THEN 'optimal' ELSE 'infeasible' END AS status,
       CASE WHEN s.status = 'optimal' THEN minimum + least(room, greatest(0, budget - min_total - room_before)) END
           AS spend,
       weight * spend AS reduction
FROM ranked_lines JOIN scenario_states AS s USING (scenario_id)
