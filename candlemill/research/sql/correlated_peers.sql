-- Each symbol's five closest peers.
-- uses: sector_correlations
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INTEGER
           AS place,
       peer, shared_days, correlation
FROM sector_correlations
QUALIFY place <= 5
