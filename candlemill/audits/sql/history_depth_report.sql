-- The range of entries in each backfill response.
-- uses: opened_responses
SELECT response_id, symbol, run_date - 1825 AS requested_start, status, len(r.entries) AS entries,
       r.entries[-1] ->> '$.datetime' AS earliest, r.entries[1] ->> '$.datetime' AS latest
FROM opened_responses r
WHERE run_mode = 'backfill'
