-- The latest known close on every session.
-- uses: symbol_sessions, stage_bars
SELECT s.symbol, s.trading_date, b.close, b.trading_date AS close_date,
       coalesce(b.trading_date < s.trading_date, false) AS is_filled
FROM symbol_sessions s
ASOF LEFT JOIN (FROM stage_bars WHERE close IS NOT NULL) b
  ON s.symbol = b.symbol AND s.trading_date >= b.trading_date
