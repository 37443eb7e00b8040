-- uses: ranked_lines
SELECT scenario_id, row_number() OVER w AS step_no, line_id, weight, min_total + room_before AS from_budget,
       min_impact + coalesce(sum(weight * room) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS from_impact,
       from_budget + cap - minimum AS to_budget
FROM ranked_lines
JOIN (
    SELECT scenario_id, sum(minimum) AS min_total, sum(weight * minimum) AS min_impact
    FROM ranked_lines
    GROUP BY scenario_id
    HAVING bool_or(minimum > cap) IS NOT TRUE
) USING (scenario_id)
WHERE room > 0 AND isfinite(room_before)
WINDOW w AS (PARTITION BY scenario_id ORDER BY weight DESC, line_id)
