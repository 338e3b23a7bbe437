-- Calls and failures per UTC hour and run mode.
-- uses: opened_responses
SELECT utc::DATE AS fetch_date, hour(utc)::INTEGER AS fetch_hour, run_mode, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS transport_failures,
       count(*) FILTER (http_status = 200 AND NOT usable) AS body_failures,
       count(*) FILTER (attempt > 1) AS retries, count(DISTINCT symbol) AS symbols
FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM opened_responses)
GROUP BY ALL
