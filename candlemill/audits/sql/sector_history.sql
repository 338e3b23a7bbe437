-- Runs of bars under one sector.
-- uses: daily_returns, listed
WITH spells AS (
    SELECT symbol, sector, min(trading_date) AS valid_from, count(*) AS bars
    FROM (
        SELECT *, ticker_row_num - row_number() OVER (
                      PARTITION BY symbol, sector ORDER BY trading_date) AS spell
        FROM daily_returns
    )
    GROUP BY symbol, sector, spell
)
SELECT symbol, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to,
       spells.sector, bars, spells.sector = listed.sector AS matches_list
FROM spells LEFT JOIN listed USING (symbol)
