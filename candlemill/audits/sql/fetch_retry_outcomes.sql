-- How fetching ended per symbol and run.
-- uses: opened_responses, triage_api_entries
WITH verdicts AS (
    SELECT response_id, bool_or(verdict LIKE 'bad%') AS voided,
           count(*) FILTER (verdict = 'ok') AS good
    FROM triage_api_entries
    GROUP BY ALL
)
SELECT symbol, run_mode, run_date, count(*) AS responses,
       count(*) FILTER (NOT usable OR voided) AS failed,
       count(*) FILTER (attempt > 1) AS retries,
       coalesce(sum(good) FILTER (NOT voided), 0)::BIGINT AS bars,
       CASE WHEN bars > 0 THEN 'delivered' WHEN failed = responses THEN 'gave_up'
            ELSE 'empty' END AS outcome,
       last(message ORDER BY fetched_at, response_id) FILTER (status = 'error') AS last_message
FROM opened_responses LEFT JOIN verdicts USING (response_id)
GROUP BY symbol, run_mode, run_date
