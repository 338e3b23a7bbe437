-- The smallest symbol that each symbol reaches over strong correlations.
-- uses: stage_bars, sector_correlations
WITH RECURSIVE reach AS (
    SELECT symbol, arg_max(sector, trading_date) AS sector, symbol AS reached
    FROM stage_bars
    GROUP BY symbol
    UNION
    SELECT reach.symbol, reach.sector, link.peer
    FROM reach JOIN sector_correlations link ON link.symbol = reached AND correlation >= 0.7
)
SELECT symbol, sector, min(reached) AS cluster,
       count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY symbol, sector
