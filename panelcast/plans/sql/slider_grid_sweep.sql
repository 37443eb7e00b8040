-- uses: slider_settings
SELECT budget, min_renewables, min_buildings, max_transport,
       CASE WHEN min_renewables + min_buildings > budget THEN 'infeasible' ELSE 'optimal' END AS status,
       CASE WHEN status = 'optimal' THEN 0.9::DOUBLE * (budget - min_buildings) + 0.85::DOUBLE * min_buildings END
           AS impact,
       coalesce(n, 0) AS n_requests
FROM (SELECT *, unnest(generate_series(20, 200, 10))::INTEGER AS max_transport
      FROM (SELECT *, unnest(generate_series(10, 150, 10))::INTEGER AS min_buildings
            FROM (SELECT *, unnest(generate_series(10, 200, 10))::INTEGER AS min_renewables
                  FROM (SELECT unnest(generate_series(50, 500, 10))::INTEGER AS budget))))
LEFT JOIN (
    SELECT budget // 10 * 10 AS budget, min_renewables // 10 * 10 AS min_renewables,
           min_buildings // 10 * 10 AS min_buildings, max_transport // 10 * 10 AS max_transport, count(*) AS n
    FROM slider_settings
    WHERE in_range
    GROUP BY 1, 2, 3, 4
) USING (budget, min_renewables, min_buildings, max_transport)
