-- Monthly fifths by past six-month return.
-- uses: stage_bars
WITH months AS (
    SELECT symbol, date_trunc('month', trading_date)::DATE AS month_start,
           arg_max(close, trading_date) AS close
    FROM stage_bars
    WHERE close > 0
    GROUP BY ALL
), scored AS (
    SELECT m.symbol, m.month_start, ln(p.close / q.close) AS score, ln(m.close / p.close) AS earned
    FROM months m
    JOIN months p ON p.symbol = m.symbol AND p.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months q ON q.symbol = m.symbol AND q.month_start = m.month_start - INTERVAL 7 MONTH
), placed AS (
    SELECT *, 5 * (row_number() OVER (entrants ORDER BY round(score, 10), symbol) - 1)
              // count(*) OVER entrants + 1 AS fifth
    FROM scored
    WINDOW entrants AS (PARTITION BY month_start)
)
SELECT month_start, fifth::INTEGER AS quintile, count(*) AS symbols, avg(score) AS mean_score,
       avg(earned) AS mean_return
FROM placed
GROUP BY ALL
