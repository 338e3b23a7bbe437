-- The good entries of the responses that hold no bad one.
-- uses: opened_responses, triage_api_entries
SELECT response_id, entry_no, symbol, run_mode, fetched_at, trading_date,
       open, high, low, close, volume
FROM triage_api_entries JOIN opened_responses USING (response_id, symbol)
WHERE verdict = 'ok'
  AND response_id NOT IN (SELECT response_id FROM triage_api_entries WHERE verdict LIKE 'bad%')
