SELECT event_type, seq_no, event_id, CASE WHEN seq_no <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split, y, inputs
FROM (
    SELECT event_type, event_id, value AS y, row_number() OVER w - 12 AS seq_no,
           count(*) OVER (PARTITION BY event_type) - 12 AS n,
           list(value) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    WINDOW w AS (PARTITION BY event_type ORDER BY ts, event_id, value)
)
WHERE seq_no > 0
