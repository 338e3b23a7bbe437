-- Every file after landing, and whether it is a year old on 2026-06-04.
-- uses: parse_api_responses, listed, read_landed_files
WITH days AS (
    SELECT 'ticker=' || symbol || '/dt=' || trading_date || '.json' AS path, fetched_at
    FROM parse_api_responses JOIN listed USING (symbol) WHERE run_mode = 'incremental'
    QUALIFY rank() OVER (PARTITION BY symbol, trading_date ORDER BY fetched_at, response_id) = 1
), histories AS (
    SELECT 'ticker=' || symbol || '/full_history.json' AS path, fetched_at
    FROM parse_api_responses JOIN listed USING (symbol) WHERE run_mode = 'backfill'
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
), written AS (
    FROM days ANTI JOIN landed_files USING (path) UNION ALL FROM histories
), files AS (
    SELECT path, fetched_at AS written_at, count(*) AS lines,
           if(path IN (SELECT path FROM landed_files), 'replaced', 'created') AS origin
    FROM written GROUP BY path, fetched_at
    UNION ALL
    SELECT path, written_at, count(line_no), 'given'
    FROM landed_files ANTI JOIN written USING (path) LEFT JOIN read_landed_files USING (path)
    GROUP BY path, written_at
)
SELECT path, written_at, origin,
       epoch_us(written_at) <= epoch_us(TIMESTAMP '2025-06-04') AS expired,
       if(expired, 0, lines) AS lines_left
FROM files
