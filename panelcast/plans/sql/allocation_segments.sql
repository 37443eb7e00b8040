-- uses: allocate_budgets
SELECT scenario_id, row_number() OVER w AS segment_no, line_id, sector, spend, sum(spend) OVER w - spend AS start_at,
       sum(spend) OVER w AS end_at
FROM allocate_budgets
WHERE spend > 0
WINDOW w AS (PARTITION BY scenario_id ORDER BY line_id)
