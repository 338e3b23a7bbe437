-- Each listed symbol with its smallest sector.
SELECT symbol, min(sector) AS sector FROM tickers GROUP BY symbol
