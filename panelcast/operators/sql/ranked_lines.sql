-- uses: spending_lines
-- Each line with the money that it can usefully take, and that the lines funded before it can.
SELECT *, coalesce(sum(room) OVER (
    PARTITION BY scenario_id ORDER BY weight DESC, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0) AS room_before
FROM (SELECT *, CASE WHEN weight > 0 THEN coalesce(cap - minimum, 'inf'::DOUBLE) ELSE 0 END AS room FROM spending_lines)
