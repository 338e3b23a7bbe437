-- Each symbol's stretches of fetching without a gap of more than 48 hours.
WITH gaps AS (
    SELECT *, (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
                  PARTITION BY symbol ORDER BY fetched_at)) / 3600e6 AS hours
    FROM (SELECT DISTINCT record_id, symbol, fetched_at FROM fetched_bars)
), spans AS (
    SELECT *, count(*) FILTER (hours > 48) OVER (PARTITION BY symbol ORDER BY fetched_at) AS span
    FROM gaps
)
SELECT symbol, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS records,
       coalesce(max(hours) > 120, false) AS after_outage
FROM spans
GROUP BY symbol, span
