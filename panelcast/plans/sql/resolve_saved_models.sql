SELECT series_key, folder, model_id, scaler_id,
       CASE WHEN model_id IS NULL OR scaler_id IS NULL THEN 'not_loaded'
            WHEN u >= 1 AND d >= 1 AND len(means) = 7 AND len(scales) = 7 AND list_min(scales) > 0
             AND len(input_w) = 28 * u AND len(state_w) = 4 * u * u AND len(gate_b) = 4 * u
             AND len(dense_w) = u * d AND len(out_w) = d
             AND list_bool_and([
                 isfinite(number) IS TRUE
                 FOR number IN flatten([input_w, state_w, gate_b, dense_w, dense_b, out_w, [out_b], means, scales])
             ]) THEN 'ok'
            ELSE 'damaged' END AS status,
       CASE WHEN status = 'ok' THEN u::INTEGER END AS units
FROM (
    SELECT series_key,
           CASE WHEN series_key IN (SELECT series_key FROM saved_models WHERE folder = 'models') THEN 'models'
                ELSE '.' END AS folder
    FROM (SELECT series_key FROM saved_models UNION SELECT series_key FROM saved_scalers)
)
LEFT JOIN (
    SELECT *, len(gate_b) // 4 AS u, len(dense_b) AS d
    FROM saved_models
    QUALIFY row_number() OVER (PARTITION BY series_key, folder ORDER BY saved_at DESC, model_id DESC) = 1
) USING (series_key, folder)
LEFT JOIN (
    SELECT *
    FROM saved_scalers
    QUALIFY row_number() OVER (PARTITION BY series_key, folder ORDER BY saved_at DESC, scaler_id DESC) = 1
) USING (series_key, folder)
