-- uses: lag_features
SELECT series_key, n_rows, n_complete, greatest(0, n_complete - 12) AS n_sequences,
       floor(0.8 * n_sequences)::BIGINT AS n_train, floor(0.85 * n_train)::BIGINT AS n_fit,
       n_sequences - n_train AS n_test,
       CASE WHEN n_rows = 0 THEN 'no_data' WHEN n_rows < 22 THEN 'too_short' WHEN n_fit = 0 THEN 'no_sequences'
            ELSE 'ok' END AS status
FROM (
    SELECT series_key, count(obs_date) AS n_rows, count(complete_no) AS n_complete
    FROM lag_features FULL JOIN places USING (series_key)
    GROUP BY series_key
)
