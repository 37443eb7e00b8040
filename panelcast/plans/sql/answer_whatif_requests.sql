-- uses: slider_settings
-- Renewables save most and have no cap, so they take all that the buildings' mandate leaves.
SELECT request_id,
       CASE WHEN NOT in_range THEN 'invalid' WHEN min_renewables::BIGINT + min_buildings > budget THEN 'infeasible'
            ELSE 'optimal' END AS status,
       CASE WHEN status = 'optimal' THEN budget::DOUBLE - min_buildings END AS renewables,
       CASE WHEN status = 'optimal' THEN 0::DOUBLE END AS transport,
       CASE WHEN status = 'optimal' THEN min_buildings::DOUBLE END AS buildings,
       CASE WHEN status = 'optimal' THEN 0::DOUBLE END AS waste,
       0.9 * renewables + 0.85 * buildings AS impact,
       printf('%.2f tons', impact) AS impact_text
FROM slider_settings
