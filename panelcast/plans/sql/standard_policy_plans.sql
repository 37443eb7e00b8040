-- Renewables save most and have no cap, so they take all that the buildings' mandate leaves.
SELECT scenario_id, series_key, CASE WHEN isfinite(s.budget) THEN s.budget END AS budget,
       CASE WHEN isfinite(s.budget) IS NOT TRUE THEN 'invalid' WHEN s.budget < 15 THEN 'infeasible' ELSE 'optimal' END
           AS status,
       CASE WHEN status = 'optimal' THEN s.budget - 5 END AS renewables,
       CASE WHEN status = 'optimal' THEN 0::DOUBLE END AS transport,
       CASE WHEN status = 'optimal' THEN 5::DOUBLE END AS buildings,
       CASE WHEN status = 'optimal' THEN 0::DOUBLE END AS waste,
       0.9 * renewables + 0.5 * buildings AS impact
FROM budget_scenarios AS s
