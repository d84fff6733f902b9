-- Each endpoint's exact latency percentiles.
SELECT endpoint, percentile, coalesce(len(sorted), 0) AS samples,
       coalesce(sorted[1 + round_even((len(sorted) - 1) * (percentile / 100), 0)::INT], 0)
           AS latency_ms
FROM (
    SELECT endpoint, unnest([50, 95, 99]) AS percentile,
           list(latency_ms ORDER BY latency_ms) FILTER (ok AND latency_ms IS NOT NULL) AS sorted
    FROM request_log
    GROUP BY endpoint
)
