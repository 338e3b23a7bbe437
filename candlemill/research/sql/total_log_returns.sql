-- The rows of total_return_closes that follow another, with their log return.
-- uses: total_return_closes
SELECT *, ln(total_return_close / lag(total_return_close) OVER bars) AS log_return
FROM total_return_closes
WINDOW bars AS (PARTITION BY symbol ORDER BY trading_date)
QUALIFY log_return IS NOT NULL
