-- Every distinct request with its defaults filled in.
SELECT *, budget BETWEEN 50 AND 500 AND min_renewables BETWEEN 10 AND 200 AND min_buildings BETWEEN 10 AND 150
          AND max_transport BETWEEN 20 AND 200 AS in_range
FROM (
    SELECT DISTINCT request_id, requested_at, coalesce(budget, 165) AS budget,
           coalesce(min_renewables, 50) AS min_renewables, coalesce(min_buildings, 30) AS min_buildings,
           coalesce(max_transport, 80) AS max_transport
    FROM whatif_requests
)
