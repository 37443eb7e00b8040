SELECT e.event_id, e.user_id, p.event_id AS purchase_id, p.value AS purchase_value,
       epoch_us(p.ts) - epoch_us(e.ts) AS gap_us
FROM (SELECT *, row_number() OVER () AS row_id FROM events WHERE event_type IS DISTINCT FROM 'purchase') AS e
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY event_id, value NULLS FIRST) AS place
    FROM events
    WHERE event_type = 'purchase'
) AS p ON p.user_id = e.user_id AND p.ts BETWEEN e.ts - INTERVAL 6 HOUR AND e.ts + INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY abs(gap_us), p.ts, CASE WHEN p.ts <= e.ts THEN -place ELSE place END
) = 1
