SELECT series_key, artifact, listed, CASE WHEN has_file THEN 'train' ELSE 'load' END AS next_stage
FROM (
    SELECT series_key, listed, has_file, unnest(['panel_file', 'model', 'scaler']) AS artifact,
           unnest([has_file, has_model, has_scaler]) AS is_present
    FROM (
        SELECT series_key, listed, series_key || '_timeseries.csv' IN (SELECT file_name FROM panel_files) AS has_file,
               series_key IN (SELECT series_key FROM saved_models WHERE folder IN ('models', '.')) AS has_model,
               series_key IN (SELECT series_key FROM saved_scalers WHERE folder IN ('models', '.')) AS has_scaler
        FROM places
    )
)
WHERE NOT is_present
