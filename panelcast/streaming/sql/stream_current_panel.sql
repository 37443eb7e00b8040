-- uses: current_panel
SELECT * EXCLUDE (n_reports) FROM current_panel
