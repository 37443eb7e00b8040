-- Lines with their defaults filled in; a null cap is no cap.
SELECT line_id, scenario_id, sector, CASE WHEN isfinite(weight) THEN weight ELSE 0 END AS weight,
       CASE WHEN isfinite(min_spend) THEN min_spend ELSE 0 END AS minimum,
       CASE WHEN isfinite(max_spend) THEN max_spend END AS cap
FROM scenario_sectors
