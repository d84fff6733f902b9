-- Distinct requests and rejections per hour.
-- uses: validate_requests
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid AND seconds_remaining <= 300) AS late_game_requests,
       rejected / requests AS rejected_share
FROM validate_requests
JOIN (SELECT DISTINCT request_id, received_at FROM prediction_requests) USING (request_id)
GROUP BY 1
