-- The complete records of listed symbols with their sector.
-- uses: complete_records, listed
SELECT * EXCLUDE (fetched_at) FROM complete_records JOIN listed USING (symbol)
