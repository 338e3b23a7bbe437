-- Bars above three times the median volume of the 20 before.
-- uses: stage_bars
SELECT symbol, trading_date, volume, median(volume::DOUBLE) OVER recent AS median_volume,
       volume / median_volume AS volume_ratio
FROM stage_bars
WHERE volume > 0
WINDOW recent AS (
    PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND volume > 3 * median_volume
