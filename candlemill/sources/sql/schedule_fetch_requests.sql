-- The planned requests in order of urgency, 800 to a day.
-- uses: plan_fetch_requests
SELECT symbol, run_mode, start_date, end_date + (place // 800)::INTEGER AS end_date,
       end_date - 1 + (place // 800)::INTEGER AS call_date,
       (place % 800 + 1)::INTEGER AS call_no
FROM (
    SELECT *, row_number() OVER (ORDER BY run_mode = 'backfill', start_date, symbol) - 1 AS place
    FROM plan_fetch_requests
)
