-- uses: current_panel
SELECT * EXCLUDE (report_id, n_reports) FROM current_panel
