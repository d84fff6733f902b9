-- The throughput and latency of each load test.
SELECT bench_id, endpoint, requests, successful, requests - successful AS failures,
       if(seconds = 0, 0, successful / seconds) AS throughput_rps,
       coalesce(list_avg(sorted), 0) AS mean_ms,
       coalesce(sorted[1 + round_even((len(sorted) - 1) * 0.5::DOUBLE, 0)::INT], 0) AS p50_ms,
       coalesce(sorted[1 + round_even((len(sorted) - 1) * 0.95::DOUBLE, 0)::INT], 0) AS p95_ms,
       coalesce(sorted[1 + round_even((len(sorted) - 1) * 0.99::DOUBLE, 0)::INT], 0) AS p99_ms,
       coalesce(sorted[-1], 0) AS max_ms
FROM (
    SELECT bench_id, endpoint, count(*) AS requests, count(*) FILTER (ok) AS successful,
           max(start_micros / 1e6 + coalesce(latency_ms, 0) / 1e3) AS seconds,
           list(latency_ms ORDER BY latency_ms) FILTER (ok AND latency_ms IS NOT NULL) AS sorted
    FROM (
        SELECT *, epoch_us(started_at)
                  - min(epoch_us(started_at)) OVER (PARTITION BY bench_id, endpoint) AS start_micros
        FROM request_log
    )
    GROUP BY ALL
)
