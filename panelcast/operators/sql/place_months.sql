-- uses: month_ends
SELECT *, unnest((SELECT list(obs_date) FROM month_ends)) AS obs_date FROM places
