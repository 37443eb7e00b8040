-- uses: slider_settings, answer_whatif_requests
SELECT requested_at::DATE AS request_date, hour(requested_at)::INTEGER AS request_hour,
       count(*) FILTER (status = 'invalid') AS n_invalid, count(*) FILTER (status = 'infeasible') AS n_infeasible,
       count(*) FILTER (status = 'optimal') AS n_optimal, avg(impact) AS mean_impact
FROM slider_settings JOIN answer_whatif_requests USING (request_id)
GROUP BY request_date, request_hour
