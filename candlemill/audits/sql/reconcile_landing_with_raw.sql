-- Each landed day against the raw table.
-- uses: read_landed_files, finite_raw
WITH lines AS (
    SELECT l.path, l.line_no, symbol, trading_date, count(r.sector) AS stored,
           bool_or(r.sector IS NOT NULL AND (l.open, l.high, l.low, l.close, l.volume)
                   IS NOT DISTINCT FROM (r.open, r.high, r.low, r.close, r.volume)) AS found
    FROM read_landed_files l LEFT JOIN finite_raw r USING (symbol, trading_date)
    GROUP BY ALL
)
SELECT symbol, trading_date, count(*) AS landed_lines, max(stored) AS raw_rows,
       count(*) FILTER (NOT found) AS unmatched_lines,
       CASE WHEN raw_rows = 0 THEN 'not_loaded' WHEN unmatched_lines > 0 THEN 'differs'
            ELSE 'matched' END AS status
FROM lines
GROUP BY symbol, trading_date
