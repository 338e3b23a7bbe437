-- The facts once the backfilled histories are loaded.
-- uses: ingest_backfill
WITH loaded AS (FROM ohlcv_raw UNION ALL FROM ingest_backfill)
FROM facts_of(loaded)
