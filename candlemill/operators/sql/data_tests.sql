-- Failures per layer and test. The facts have the keys of the staged bars.
-- uses: stage_bars
WITH raw_days AS (
    SELECT *, count(*) OVER day AS copies, row_number() OVER day AS copy_no
    FROM ohlcv_raw
    WINDOW day AS (PARTITION BY symbol, trading_date)
), layers AS (
    SELECT 'raw' AS layer, count(*) AS rows_checked, MAP {
        'not_null_symbol': count(*) - count(symbol),
        'not_null_trading_date': count(*) - count(trading_date),
        'not_null_sector': count(*) - count(sector),
        'unique_symbol_date': count(*) FILTER (copies > 1 AND copy_no = 1)} AS tests
    FROM raw_days
    UNION ALL
    SELECT 'staging', count(*), MAP {
        'not_null_ohlcv_id': count(*) - count(ohlcv_id),
        'not_null_symbol': count(*) - count(symbol),
        'not_null_trading_date': count(*) - count(trading_date),
        'unique_ohlcv_id': count(ohlcv_id) - count(DISTINCT ohlcv_id)}
    FROM stage_bars
    UNION ALL
    SELECT 'mart', count(*), MAP {
        'not_null_symbol': count(*) - count(symbol),
        'not_null_trading_date': count(*) - count(trading_date),
        'unique_symbol_date': count(*) - count(DISTINCT (symbol, trading_date))}
    FROM stage_bars
)
SELECT layer, test.key AS test_name, rows_checked, test.value AS failures, test.value = 0 AS passed
FROM (SELECT *, unnest(map_entries(tests)) AS test FROM layers)
