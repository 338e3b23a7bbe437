-- The refused landed lines.
-- uses: judged_lines
SELECT path, line_no, regexp_replace(line, '\r$', '') AS line, reason
FROM judged_lines
WHERE reason IS NOT NULL
