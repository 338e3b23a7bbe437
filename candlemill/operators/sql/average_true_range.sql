-- The true range and its Wilder average.
-- uses: true_ranges, smoothed
SELECT symbol, trading_date, true_range, CASE WHEN ticker_row_num >= 14 THEN y END AS atr_14
FROM true_ranges JOIN smoothed USING (symbol, ticker_row_num)
WHERE measure = 'range'
