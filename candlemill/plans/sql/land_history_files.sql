-- Every history file after the fetched ones were written.
-- uses: fetched_histories, read_landed_files
WITH written AS (
    SELECT 'ticker=' || symbol || '/full_history.json' AS path, trading_date, volume
    FROM fetched_histories
), lines AS (
    SELECT *, CASE WHEN path IN (SELECT path FROM landed_files)
                   THEN 'replaced' ELSE 'created' END AS action
    FROM written
    UNION ALL
    SELECT path, trading_date, volume, 'kept'
    FROM landed_files LEFT JOIN read_landed_files USING (path)
    WHERE regexp_full_match(path, 'ticker=[^/]+/full_history\.json')
      AND path NOT IN (SELECT path FROM written)
)
SELECT path, action, count(trading_date) AS line_count, min(trading_date) AS first_date,
       max(trading_date) AS last_date, sum(volume)::BIGINT AS total_volume
FROM lines
GROUP BY ALL
