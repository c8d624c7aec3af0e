-- Stripped dates and whether both are real month/day/year dates.
SELECT row_seq, start_date, end_date, coalesce((CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END) IS NOT NULL, false) AND coalesce((CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) IS NOT NULL, false) AS passed
FROM (SELECT row_seq, regexp_replace(start_date, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS start_date, regexp_replace(end_date, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS end_date FROM event_rows)
